"""Shared Spark session and corpus fixtures."""

import os
import shutil

import pytest

from tests import small_library
from tests.support import settings
from wordtide import Corpus, build_corpus, create_session
from wordtide.operators.catalog import get_earliest_records
from wordtide.operators.lookup import BROADCAST_LIMIT


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "wordtide-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, too short to benefit from full JIT compilation.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC with daylight saving to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def raw_corpus(spark):
    return Corpus.from_texts(
        get_earliest_records(small_library.create_records_df(spark)),
        small_library.texts(spark),
    )


@pytest.fixture(scope="session")
def built_folder(spark, tmp_path_factory):
    """Build the small library corpus and return its path. Tests must treat it as read-only."""
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    records_df = small_library.create_records_df(spark)
    texts_df = small_library.texts(spark)
    return build_corpus(
        corpus_dir, records_df, small_library.FIELDS, texts=texts_df
    ).root


@pytest.fixture(scope="session")
def stored_corpus(spark, built_folder):
    return Corpus.open(spark, built_folder)


@pytest.fixture(params=["raw_corpus", "stored_corpus"])
def corpus(request):
    """Run the test against both the raw and the stored small library corpus."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus_folder(built_folder, tmp_path):
    """Return the path to a writable, per-test copy of the stored corpus."""
    return str(shutil.copytree(built_folder, tmp_path / "corpus"))


@pytest.fixture
def nothing_is_small(spark):
    """Disable broadcast joins and partition coalescing to simulate large tables."""
    overrides = {
        BROADCAST_LIMIT: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
