"""Small synthetic documents covering typical inputs and edge cases."""

import random

from tests.support import create_df

SYLLABLES = "ka to mi ra shen ul ve do pli an or eth sa qui bro né wü".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "one two three four",
    "  Leading and  trailing, spaces. \n\n next line\r\n\ttabbed  ",
    "it's 3.14, isn't it...  we'll see,ok.'s",
    "no  break  em　\n wide\x85 next\x1c \x1f odd    end",
    "ΟΔΥΣΣΕΥΣ İstanbul é ́ ß ǅ",
    "日本語のテキスト 😀🙂 𝒳 � \x00 nul",
    "a <|endoftext|> b<|startoftext|>, <s> </s> <unk> <0x41>",
    "x" * 3000,
    " " * 101 + "-" * 203,
]


def words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    """Generate sentences of synthetic words with random punctuation and line breaks."""
    rng = random.Random(f"marks {seed}")
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    text = "".join(word + sep for word, sep in zip(words(seed, n_words), separators))
    return text.strip(" ,.\n") + "."


def documents(spark, texts, partitions=3):
    """Create a `(doc_id, text)` DataFrame from a list of texts or a dict of ID to text."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return create_df(spark, "doc_id long, text string", rows).repartition(partitions)


def make_dirty_docs(docs_df, *conflicting_cols, key="doc_id"):
    """Return each row twice plus once with a null ID, adding columns to test name collisions."""
    null_id_df = docs_df.selectExpr(f"CAST(NULL AS long) AS {key}", f"* EXCEPT ({key})")
    extra_cols = [
        f"'extra' AS `{name}`"
        for name in (*conflicting_cols, "row", "count", "_salt", "a.b")
    ]
    extra_cols.append("map('key', 1) AS a_map")
    return docs_df.union(docs_df).unionByName(null_id_df).selectExpr("*", *extra_cols)
