"""Word frequency trends, updated incrementally from a stream of texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.collation import Collation
from wordtide.functions.measures import ratio
from wordtide.functions.tokens import tokenize
from wordtide.operators.columns import with_computed
from wordtide.operators.lookup import Lookup
from wordtide.operators.matching import compute_term_keys
from wordtide.session import materialize
from wordtide.store import Store
from wordtide.streaming.batches import add_to_totals, start_stream_to_store
from wordtide.streaming.state import deduplicate_stream, state_on_disk

_COUNT_COLUMNS = ("word_count", "text_count", "total_words")


def track_words(
    texts: DataFrame,
    documents: DataFrame,
    store_path: str,
    words: Sequence[str],
    group_cols: Sequence[str],
    collation: Collation = Collation.INSENSITIVE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `trend` table in `store_path` from a stream of `(filename, text)` rows.

    The table has `word_count`, `text_count`, `total_words` and `words_per_million` grouped by
    `group_cols`, which must be single-valued columns of `documents`. Duplicate texts are dropped
    no matter how late they arrive. Spark's state store holds a digest of each text, and each
    micro-batch looks up only its own digests.
    """
    spark = texts.sparkSession
    store = Store(spark, store_path)
    term_keys = sorted(set(compute_term_keys(spark, words, collation).values()))
    document_lookup = Lookup.of(
        materialize(documents.select("filename", *group_cols), "documents")
    )

    def stage_batch(batch_df: DataFrame) -> None:
        enriched = document_lookup.narrowed_to(batch_df, "filename").join(
            batch_df, "filename"
        )
        trend = add_to_totals(
            store.get("trend"),
            enriched.select(*group_cols, *_COUNT_COLUMNS),
            group_cols,
        )
        rate = ratio(F.col("word_count"), F.col("total_words"), per=1e6)
        store.stage({"trend": trend.withColumn("words_per_million", rate)})

    increments = _compute_increments(texts, term_keys, collation)
    deduplicated = deduplicate_stream(
        increments, ["filename", "_digest", "text_count"]
    ).drop("_digest")
    with state_on_disk(spark):
        return start_stream_to_store(
            deduplicated, store, "trend", stage_batch, trigger_interval, has_state=True
        )


def _compute_increments(
    texts: DataFrame, term_keys: Sequence[str], collation: Collation
) -> DataFrame:
    """Return a row of count increments per text, plus a document-level row if the text has hits.

    After deduplication, each text and each matching document is counted once. The rows hold a
    digest instead of the text, so the full text is never shuffled.
    """
    texts_with_hits = with_computed(
        with_computed(texts, _tokens=tokenize("text")),
        _hits=F.size(
            F.filter("_tokens", lambda token: collation.key(token).isin(term_keys))
        ),
    )
    text_row_sql = "(unhex(sha2(text, 256)), _hits, 0, size(_tokens))"
    document_row_sql = "if(_hits > 0, (binary(NULL), 0, 1, 0), NULL)"
    row_type = (
        f"struct<_digest:binary,{','.join(f'{name}:int' for name in _COUNT_COLUMNS)}>"
    )
    rows = F.array(
        *(
            F.expr(row_sql).cast(row_type)
            for row_sql in (text_row_sql, document_row_sql)
        )
    )
    return texts_with_hits.select("filename", F.inline(F.array_compact(rows)))
