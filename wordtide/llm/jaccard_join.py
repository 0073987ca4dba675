"""Exact n-gram Jaccard self-join, and near-duplicate grouping over the resulting edges.

1. Exact duplicates are collapsed to one representative, the document with the smallest id.
2. Counting shared segment subsets prunes the shingle sets that cannot have a match.
3. The remaining sets are indexed with their one-deletion neighbourhoods and assigned their cheapest
   probes. A candidate pair is not generated if either set has too many shingles unique to it.
4. Candidates are verified on their actual shingles. Indexed texts are partitioned into blocks of
   bounded size, and each text is sent once to every block that contains any of its candidates.

See `pigeonhole` for steps 2 and 3, and `verification` for step 4. Nothing is capped or sampled, and
hashes only affect candidate selection, barring a collision among one pair's 64-bit shingle hashes.

Intermediate tables grow with the corpus, so they use shuffle joins rather than broadcast joins.
Only `FlagBitmaps` of bounded size are broadcast, which avoids shuffling all texts.

All functions drop rows with a null `doc_id` and deduplicate by `doc_id`, keeping the maximum text.
Null text is treated as empty, and empty input gives empty output. Very long texts are not
truncated; a task that verifies one needs tens of bytes of memory per byte of text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.components import connected_components
from wordtide.llm.parcels import reduce_by_key
from wordtide.llm.pigeonhole import (
    DELETION,
    GUEST,
    NEVER,
    POSTINGS_SCHEMA,
    SharedSubsetCounter,
    ProbeAllocator,
    UniqueShingleCounter,
    SimilarityOptions,
)
from wordtide.llm.rows import FlagBitmaps, nest_rows, deduplicate_by_id, texts_by_id
from wordtide.llm.tasks import (
    map_partitions,
    map_text,
    choose_num_partitions,
    visit_blocks,
)
from wordtide.llm.verification import verify
from wordtide.operators.lookup import Lookup
from wordtide.session import materialize

SHINGLES_PER_BLOCK = 300_000
_MAX_COLOCATED_SHINGLES = SHINGLES_PER_BLOCK // 4


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Group near duplicates and return `(doc_id, n_shingles, component_id)` rows.

    `component_id` is the smallest id in the connected component, or the document's own id if it
    has no matches.

    Each set is first compared with the hub (most popular set) of each posting list it probes, which
    connects a group of near duplicates in linear time. After that, only candidate pairs that are
    not yet connected need verification, and all of those are verified.
    """
    index = SegmentIndex.build(docs, similarity)
    hub_edges = index.links_to_hubs()
    components = connected_components(hub_edges)
    cross_edges = index.links_between(components)
    if not cross_edges.isEmpty():
        components = connected_components(hub_edges.union(cross_edges))
    labels = components.select(F.col("doc_id").alias("representative"), "component_id")
    joined = _shuffle_join(index.members, labels, "representative", "left")
    component_id = F.coalesce("component_id", "representative").alias("component_id")
    return joined.select("doc_id", "n_shingles", component_id)


def similar_pairs(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> tuple[DataFrame, DataFrame]:
    """Return all edges `(a, b, similarity)` between representatives, and a membership table.

    Edges have `a < b`. Membership rows are `(doc_id, n_shingles, representative)`, and documents
    with the same representative all match each other. The cost scales with the number of edges,
    which is quadratic in the size of a near-duplicate group; `near_duplicate_groups` avoids this.
    """
    index = SegmentIndex.build(docs, similarity)
    return index.links_between(None), index.members


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group, with all columns unchanged."""
    docs = deduplicate_by_id(docs)
    groups = near_duplicate_groups(docs, similarity)
    is_duplicate = F.col("doc_id") != F.col("component_id")
    flags = FlagBitmaps.of(
        groups.filter(is_duplicate).select("doc_id", is_duplicate.alias("is_surplus"))
    )
    return flags.added_to(nest_rows(docs)).filter(~F.col("is_surplus")).select("row.*")


@dataclass(frozen=True, eq=False)
class SegmentIndex:
    """Materialized `postings` and `texts` for the representatives that may have matches."""

    similarity: SimilarityOptions
    members: DataFrame
    texts: DataFrame
    postings: DataFrame
    n_blocks: int

    @classmethod
    def build(cls, docs: DataFrame, similarity: SimilarityOptions) -> SegmentIndex:
        """Deduplicate, prune and index the documents (steps 1 to 3 in the module docstring)."""
        texts = texts_by_id(docs)
        members = _assign_representatives(texts, similarity)
        is_duplicate = F.col("doc_id") != F.col("representative")
        duplicates = FlagBitmaps.of(
            members.filter(is_duplicate).select("doc_id", is_duplicate.alias("is_copy"))
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            return duplicates.added_to(df).filter(~F.col("is_copy")).drop("is_copy")

        # Leaving duplicates in only prevents their representatives from being pruned, which is
        # cheaper than shuffling all texts.
        texts_to_count = deduplicate(texts) if duplicates.masks.is_small else texts
        sizes = members.filter(~is_duplicate) if duplicates.masks.is_small else members
        (n_shingles,) = sizes.agg(F.sum("n_shingles")).first()
        segments_per_shingle = (
            1.5 * (100 - similarity.percent) / similarity.percent + 0.01
        )

        counter = SharedSubsetCounter(similarity)
        n_entries = 2 * segments_per_shingle * (n_shingles or 0)
        candidates = _get_candidate_sets(
            reduce_by_key(texts_to_count, counter.entries, counter, n_entries)
        )
        roles = FlagBitmaps.of(
            candidates if duplicates.masks.is_small else deduplicate(candidates)
        )
        texts = materialize(
            roles.added_to(texts).filter("at_home OR as_guest"), "open-texts"
        )

        (n_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
        n_shingles = (n_bytes or 0) / 5
        allocator = ProbeAllocator(similarity)
        n_entries = 1.5 * (1 + segments_per_shingle) * n_shingles
        n_blocks = choose_num_partitions(
            docs.sparkSession, n_shingles, SHINGLES_PER_BLOCK
        )
        costs = reduce_by_key(texts, allocator.entries, allocator, n_entries)
        costs_by_doc = costs.repartition(n_blocks, "doc_id").sortWithinPartitions(
            "doc_id"
        )
        postings = materialize(
            map_partitions(costs_by_doc, allocator.allocate, POSTINGS_SCHEMA),
            "postings",
        )
        return cls(
            similarity, members, texts.select("doc_id", "text"), postings, n_blocks
        )

    def links_to_hubs(self) -> DataFrame:
        """Return verified edges from each set to the most popular set probing the same subset."""
        probes = self.postings.filter(
            (F.col("subset_turn") != NEVER) & (F.col("role") < DELETION)
        )
        hub = F.max_by("doc_id", F.col("popularity") + _tie_breaker())
        hubs = probes.groupBy("key").agg(hub.alias("hub"), F.count("*").alias("n"))
        hubs = materialize(hubs.filter(F.col("n") > 1).drop("n"), "hubs")
        pairs = _shuffle_join(probes.select("key", "doc_id"), hubs, "key")
        pairs = (
            pairs.filter(F.col("doc_id") != F.col("hub"))
            .select("hub", "doc_id")
            .distinct()
        )
        candidate = F.struct("doc_id", F.col("doc_id").alias("component_id"))
        by_block = pairs.groupBy("hub", self._block("doc_id"))
        requests = by_block.agg(F.collect_list(candidate).alias("partners"))
        requests = materialize(requests.withColumnRenamed("hub", "doc_id"), "visits")
        return self._verify(requests, requests.select("block", F.inline("partners")))

    def links_between(self, components: DataFrame | None) -> DataFrame:
        """Return enough edges to merge all matching components, or all edges if given None.

        Either set of a pair could find the other, so only the one in the smaller component probes.
        Members of a large group therefore generate no candidates.
        """
        postings = self._standings(components)
        bounds = self._largest_partners(postings).hint("merge")
        bounds = materialize(
            bounds.join(self._blocks_by_neighbourhood(postings), "doc_id"), "bounds"
        )
        postings = materialize(
            _shuffle_join(postings, bounds, "doc_id"), "bounded-lists"
        )
        component_rank = F.col("standing")
        min_size = F.col("size").alias("least_size")
        member = F.struct(
            "doc_id", "role", "size", min_size, "largest_partner", component_rank
        )
        pages = postings.groupBy("key", "role", "block").agg(
            F.collect_list(member).alias("members"),
            F.min("size").alias("least_size"),
            *(
                F.max(name).alias(name)
                for name in ("size", "largest_partner", "standing")
            ),
        )
        pages = materialize(
            pages.withColumn("page", F.struct("key", "role", "block")), "pages"
        )
        page_stats = F.struct(
            "page", "role", "size", "least_size", "largest_partner", "standing"
        )
        stats_list = F.collect_list(page_stats).alias("outline")
        # The page statistics are as large as the probe side, so a broadcast would save nothing.
        stats_lookup = Lookup(
            materialize(pages.groupBy("key").agg(stats_list), "outlines"), False
        )

        def is_candidate(other: Column) -> Column:
            """Check whether a member, or a page given its min/max statistics, can match the probe."""
            step = F.when(other["role"] < DELETION, F.col("subset_turn"))
            step = step.otherwise(F.col("deletion_turn")).cast("long")
            sizes = (F.col("size").cast("long"), other["size"])
            percent = self.similarity.percent
            return (
                (component_rank < other["standing"])
                & (F.col("role").bitwiseAND(other["role"]) == 0)
                & (step != NEVER)
                & (step * (100 + percent) <= sum(sizes) * (100 - percent))
                & (percent * sizes[0] <= 100 * sizes[1].cast("long"))
                & (other["least_size"] <= F.col("largest_partner"))
                & (F.col("size") <= other["largest_partner"])
            )

        def to_candidate(other: Column) -> Column:
            component_id = other["standing"]["component_id"].alias("component_id")
            return F.struct(other["doc_id"].alias("doc_id"), component_id)

        probes = stats_lookup.join(
            postings.filter(F.col("subset_turn") != NEVER), "key"
        )
        probes = probes.withColumn(
            "page", F.explode(F.filter("outline", is_candidate)["page"])
        )
        probes = materialize(probes.drop("outline", "block"), "probes")
        pages = pages.select("page", "members")
        page_candidates = F.transform(F.filter("members", is_candidate), to_candidate)
        candidates = F.array_distinct(F.flatten(F.collect_set(page_candidates))).alias(
            "partners"
        )
        requests = (
            probes.join(pages, "page").groupBy("doc_id", "page.block").agg(candidates)
        )
        indexed_docs = pages.join(probes, "page", "left_semi").select(
            "page.block", F.inline("members")
        )
        return self._verify(
            materialize(requests.filter(F.size("partners") > 0), "visits"), indexed_docs
        )

    def _standings(self, components: DataFrame | None) -> DataFrame:
        """Return postings that may connect two components, with component size and id as `standing`."""
        postings = self.postings.drop("popularity")
        singleton_rank = F.struct(
            F.lit(1).cast("long").alias("n"), F.col("doc_id").alias("component_id")
        )
        if components is None:
            return postings.withColumn("standing", singleton_rank)
        component_rank = F.struct(
            F.col("component_size").alias("n"), "component_id"
        ).alias("standing")
        ranked = _shuffle_join(
            postings, components.select("doc_id", component_rank), "doc_id", "left"
        )
        ranked = ranked.withColumn("standing", F.coalesce("standing", singleton_rank))
        component_id = F.col("standing.component_id")
        key_flags = ranked.groupBy("key").agg(
            (F.min(component_id) < F.max(component_id)).alias("is_mixed")
        )
        shared_keys = materialize(
            key_flags.filter("is_mixed").select("key"), "mixed-keys"
        )
        lookup = Lookup.shuffled(shared_keys)
        ranked = materialize(
            lookup.join(ranked, "key", "left_semi", postings), "mixed-lists"
        )
        return self._seeking_or_sought(ranked)

    def _seeking_or_sought(self, postings: DataFrame) -> DataFrame:
        """Keep the postings that can probe a larger component or be probed by a smaller one.

        A set that narrowly misses a large group shares nearly all its posting lists with the group
        but probes few of them. The filter is evaluated on one row per posting list, role and
        component, regardless of component size.
        """
        percent = self.similarity.percent
        group_keys = ["key", "role", "standing"]
        # A probe step matches the sets whose `slack` is at least the step's required slack (`need`).
        slack = F.col("size").cast("long") * (100 - percent)

        def min_required_slack(step_col: str) -> Column:
            required_slack = F.col(step_col).cast("long") * (100 + percent) - slack
            return F.min(F.when(F.col(step_col) != NEVER, required_slack))

        groups = postings.groupBy(*group_keys).agg(
            F.max(slack).alias("slack"),
            min_required_slack("subset_turn").alias("subset_need"),
            min_required_slack("deletion_turn").alias("deletion_need"),
        )
        groups = materialize(groups, "listed-groups")
        target_stats = groups.groupBy("key", F.col("role").alias("offered")).agg(
            F.max("standing").alias("highest"), F.max("slack").alias("most_slack")
        )
        required_slack = F.expr(f"if(offered < {DELETION}, subset_need, deletion_need)")
        probes = _shuffle_join(groups, target_stats, "key").withColumn(
            "need", required_slack
        )
        probes = probes.filter(
            "role & offered = 0 AND standing < highest AND need <= most_slack"
        )
        probes = materialize(
            probes.select(*group_keys, "offered", "need"), "seeking-groups"
        )
        probe_stats = probes.groupBy("key", F.col("offered").alias("role")).agg(
            F.min("standing").alias("lowest"), F.min("need").alias("need")
        )
        targets = _shuffle_join(groups, probe_stats, group_keys[:2]).filter(
            "lowest < standing AND need <= slack"
        )
        active_groups = probes.select(*group_keys).union(targets.select(*group_keys))
        return materialize(
            _shuffle_join(postings, active_groups, group_keys, "left_semi"),
            "meeting-lists",
        )

    def _largest_partners(self, postings: DataFrame) -> DataFrame:
        """Compute an upper bound on the size of each set's matches from its shared shingle count."""
        sets = materialize(postings.select("doc_id", "size").distinct(), "listed-sets")
        (n_shingles,), counter = sets.agg(F.sum("size")).first(), UniqueShingleCounter(
            self.similarity
        )
        texts = _shuffle_join(self.texts, sets.select("doc_id"), "doc_id", "left_semi")
        unique_counts = reduce_by_key(texts, counter.entries, counter, n_shingles or 0)
        sets = sets.join(
            unique_counts.groupBy("doc_id").agg(F.sum("n_own").alias("n_own")),
            "doc_id",
            "left",
        )
        percent = self.similarity.percent
        max_size_expr = (
            f"{100 + percent} * (size - coalesce(n_own, 0)) DIV {percent} - size"
        )
        bounds = sets.selectExpr(
            "doc_id", f"{max_size_expr} AS largest_partner", "size"
        )
        return bounds.filter(f"100 * largest_partner >= {percent}L * size").drop("size")

    def _blocks_by_neighbourhood(self, postings: DataFrame) -> DataFrame:
        """Return `(doc_id, block)`, co-locating each set with the largest component it probes.

        A set that narrowly misses a large group has much of that group as candidates. Co-locating
        them lets one request cover hundreds of candidates, whereas partitioning by id would need
        one request each. Groups larger than a task's fair share are salted, so that skew from one
        group cannot leave the rest of the cluster idle.
        """
        max_ranks = materialize(
            postings.groupBy("key").agg(F.max("standing").alias("top")), "tops"
        )
        target_rank = F.when(F.col("subset_turn") != NEVER, F.col("top")).otherwise(
            F.col("standing")
        )
        agg_exprs = F.max(target_rank)["component_id"].alias("home"), F.max(
            "size"
        ).alias("size")
        assignments = (
            _shuffle_join(postings, max_ranks, "key").groupBy("doc_id").agg(*agg_exprs)
        )
        assignments = materialize(assignments, "homes")
        n_shingles = assignments.agg(F.sum("size")).first()[0] or 1
        n_tasks = choose_num_partitions(
            assignments.sparkSession, n_shingles, _MAX_COLOCATED_SHINGLES
        )
        n_salts = F.ceil(F.sum("size") / (n_shingles / n_tasks)).alias("n_parts")
        salt_counts = materialize(assignments.groupBy("home").agg(n_salts), "parts")
        joined = _shuffle_join(assignments, salt_counts, "home")
        salt = F.pmod(F.xxhash64("doc_id"), "n_parts")
        return joined.select("doc_id", self._block("home", salt))

    def _verify(self, requests: DataFrame, indexed_docs: DataFrame) -> DataFrame:
        """Verify `(doc_id, block, partners)` requests and return the matching pairs as edges.

        Each candidate in `partners` must appear in `indexed_docs` with the same block.
        """
        block_docs = indexed_docs.select("doc_id", "block").distinct()
        assignments = requests.unionByName(block_docs, allowMissingColumns=True)
        # Texts are never broadcast. A hub is sent to every block, so its id may be a hot join key.
        rows = Lookup(self.texts, is_small=False).join(
            assignments, "doc_id", keys_like=requests
        )
        rows = rows.withColumns(
            {
                "text": F.col("text").cast("binary"),
                "is_visitor": F.isnotnull("partners"),
            }
        )
        compare = partial(verify, self.similarity)
        schema = "a long, b long, similarity double"
        return materialize(
            visit_blocks(rows, requests, self.n_blocks, compare, schema), "links"
        )

    def _block(self, *keys: Column | str) -> Column:
        return (
            F.pmod(F.xxhash64(*keys), F.lit(self.n_blocks)).cast("int").alias("block")
        )


def _shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    return Lookup.shuffled(right).join(left, on, how)


def _assign_representatives(
    texts: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    size = map_text(
        F.col("text"), lambda batch: pa.array(similarity.hashed_sets(batch)[1]), "long"
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    set_sizes = materialize(
        texts.select("doc_id", size.alias("n_shingles"), digest), "set-sizes"
    )
    groups = set_sizes.filter(F.col("n_shingles") > 0).groupBy("digest")
    duplicates = groups.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    ).filter("n > 1")
    joined = _shuffle_join(
        set_sizes, materialize(duplicates.drop("n"), "copies"), "digest", "left"
    )
    representative = F.coalesce("first", "doc_id").alias("representative")
    return materialize(joined.select("doc_id", "n_shingles", representative), "members")


def _get_candidate_sets(shared_counts: DataFrame) -> DataFrame:
    """Return the sets with enough shared subsets to match, flagged `at_home`, `as_guest` or both."""

    def is_candidate(role: int) -> Column:
        has_role = F.col("role") == role
        has_enough = F.sum(F.when(has_role, F.col("shared"))) >= F.max(
            F.when(has_role, F.col("needed"))
        )
        return F.coalesce(has_enough, F.lit(False))

    roles = is_candidate(0).alias("at_home"), is_candidate(GUEST).alias("as_guest")
    sets = shared_counts.groupBy("doc_id").agg(*roles)
    return materialize(sets.filter(F.col("at_home") | F.col("as_guest")), "open-sets")


def _tie_breaker() -> Column:
    """Return a tiny offset that breaks popularity ties consistently across posting lists."""
    return F.xxhash64("doc_id") / 2.0**90
