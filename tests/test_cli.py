"""End-to-end CLI tests, from raw input files to exported results."""

import json
from urllib.parse import quote

import pytest

from tests.support import read_output_text, write_files
from wordtide.cli import main

REQUEST = {
    "search_limits": {"word": "ᏣᎳᎩ"},
    "groups": ["script"],
    "counttype": ["WordCount", "TextPercent"],
}

# Synthetic input files, with one malformed line in the catalog and one in the bundle.
INPUT_FILES = {
    "catalog": '{"filename": "one", "lang": "chr", "searchstring": "1"}\n{\n'
    '{"filename": "نص ٢", "lang": "ar"}',
    "bundles/input.txt": "one\tᏣᎳᎩ, ᏣᎳᎩ!\nno tab\n",
    "raw/نص ٢.txt": '"كَتَبَ"',
    "later/catalog": '{"filename": "three", "lang": "en"}',
    "later/input.txt": "three\tᏣᎳᎩ\n",
    "corrections": '{"filename": "three", "lang": "chr", "searchstring": "3"}',
    "scripts.tsv": "lang\tscript\nchr\tCherokee\nar\tArabic\n",
    "encoded/unigrams/part": "1\t1\t7\n",
    "logs/access.log": f"192.0.2.1 GET /counts.py?query={quote(json.dumps(REQUEST))}\n",
}


def test_cli_runs_from_ingestion_to_export(spark, tmp_path, capsys):
    write_files(tmp_path, INPUT_FILES)

    def run(command, *extra_args):
        """Run a CLI command with `@` expanded to the input directory and return its stdout."""
        assert (
            main(
                [
                    *(arg.replace("@", f"{tmp_path}/") for arg in command.split()),
                    *extra_args,
                ]
            )
            == 0
        )
        return capsys.readouterr().out

    run("guess-fields @catalog @fields.json")
    summary = run(
        "build @corpus @catalog @fields.json --bundles @bundles --text-dir @raw"
    )
    assert "rejected_records: 1 rows\nskipped_lines: 1 rows\n" in summary
    run("append @corpus @later/catalog --bundles @later/input.txt")
    assert "replaced" in run("update @corpus @later/catalog --bundles @later/input.txt")
    run("add-metadata @corpus scripts @scripts.tsv")
    assert "replaced" in run("merge-records @corpus @corrections")
    assert "/corpus/unigrams/" in run("compact @corpus")
    fields = run("fields @corpus")
    assert "script" in fields
    assert sorted(run("query @corpus", '{"method": "returnPossibleFields"}')) == sorted(
        fields
    )

    run("query @corpus --output @chart --format json", json.dumps(REQUEST))
    assert sorted(read_output_text(tmp_path / "chart").splitlines()) == [
        '{"Arabic":[0,0.0]}',
        '{"Cherokee":[3,100.0]}',
    ]
    run(
        "query @corpus --output @hits",
        json.dumps({**REQUEST, "method": "search_results"}),
    )
    assert (
        read_output_text(tmp_path / "hits")
        == "rank_no\tfilename\tsearchstring\n1\tthree\t3\n2\tone\t1\n"
    )
    assert "|NULL |1 " in run("answer-logs @corpus @logs @answers")
    assert "unknown_corpus" in run("route-logs @logs @routed --database main @corpus")
    run("export-searches @logs @searches")
    assert read_output_text(tmp_path / "searches") == "192.0.2.1\t\t1\t\t\tᏣᎳᎩ\t\t\n"
    assert "1\tᏣᎳᎩ\t2\n" in read_output_text(
        run("export-vocabulary @corpus @words").strip()
    )
    run("load-counts @corpus @encoded --replace")
    assert "|7 " in run("query @corpus", json.dumps(REQUEST))
    run("export-catalog @corpus @export --gzip")
    assert read_output_text(tmp_path / "export" / "catalog").count("\n") == 3
    assert "|1          |NULL       |2 " in run("merge @merged @corpus @corpus")
    assert "2 documents" in run("withdraw @merged", '{"script": "cherokee"}')
    assert "3 documents" in run("withdraw --defer @merged", '{"doc_id": {"$gt": 0}}')
    assert "/unpurged/" in run("purge @merged")


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["query", "@", '{"groups": "colour", "counttype": "WordCount"}'],
            "unknown field",
        ),
        (
            ["query", "@", '{"groups": [], "counttype": "WordCount"}', "--output", "@"],
            "exists",
        ),
        (["merge-records", "@", "@/missing"], "does not exist"),
        (["fields", "@/missing"], "has no table"),
        (["withdraw", "@", '{"filename": []}'], "cannot be empty"),
        (["merge", "@", "@"], "none of them"),
        (["index", "@", "trigrams"], "can be stored by document"),
        (["update-topics", "@"], "no topic model"),
    ],
)
def test_invalid_command_exits_with_one_line_error(
    built_folder, capsys, arguments, message
):
    assert main([arg.replace("@", built_folder) for arg in arguments]) == 1
    (line,) = capsys.readouterr().err.splitlines()
    assert message in line
