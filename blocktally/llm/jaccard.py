"""Exact Jaccard similarity join on word shingles, using grouped prefix filtering (Bouros, Ge and Mamoulis,
"Spatio-textual similarity joins", 2012).

Texts with the same prefix and set size form a group. Candidate group pairs share a prefix shingle and are pruned by
size, positional and bitmap filters (Sandes, Teodoro and Melo, "Bitmap filter", 2020). The remaining pairs are expanded
to their members and verified against the full sets. The filters have no false negatives, and nothing is capped.

Rows that share a shingle, group or component are only ever aggregated or sort-merge joined. Both sides of these joins
read directly from a shuffle, which allows adaptive query execution to split a skewed key across tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktally.llm.columns import (
    has_duplicates,
    pack_columns,
    null_to_empty,
    unpack_columns,
)
from blocktally.llm.shingles import BITMAP_WORDS, ordered_sets
from blocktally.operators.graph import with_connected_components
from blocktally.operators.joins import Lookup
from blocktally.storage import checkpoint, checkpoint_with_metrics


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A document's set holds the 64-bit hashes of the distinct ``shingle_words``-word n-grams in its full text, with A-Z
    lowercased. A shorter text is a single shingle. A null text, or one with no words, has an empty set and matches
    nothing, not even its exact duplicates. The threshold is compared using integer arithmetic, so ties match.

    Exact duplicates are joined once, under their smallest id. Every row counts as a document, including duplicate rows.
    A null id identifies a text or component only if it has no other id. Empty input produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        shingle_words: int = 5,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be 1 or more, and threshold must lie in (0, 1]"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._id_column = id_column
        packed = pack_columns(
            documents, id=F.col(id_column), text=null_to_empty(text_column)
        )
        self._rows = packed.withColumn(
            "digest", F.unhex(F.sha2("text", 256).substr(1, 32))
        )
        self._documents = checkpoint(
            self._rows.select("id", "digest", F.octet_length("text").alias("bytes"))
        )
        self._texts, metrics = checkpoint_with_metrics(
            self._documents.groupBy("digest", "bytes").agg(
                F.min("id").alias("first_id"), F.count("*").alias("copies")
            ),
            texts=F.count("*"),
            bytes=F.expr("coalesce(sum(bytes), 0)"),
        )
        duplicates = Lookup(
            self._texts.filter("copies > 1").select("digest", "first_id")
        )
        canonical = duplicates.join(self._rows.drop("row"), ["digest"], "left").filter(
            "first_id IS NULL OR first_id = id"
        )
        texts = canonical.select("digest", "text")
        self._ids_repeat = has_duplicates(self._documents, "id")
        if self._ids_repeat:
            # Otherwise any number of duplicates that also share an id would all land in the same tile.
            texts = texts.distinct()
        self._sets = checkpoint(
            ordered_sets(
                texts, metrics.texts, metrics.bytes, shingle_words, self._threshold
            )
        )
        candidates = self._sets.filter("prefix IS NOT NULL").selectExpr(
            "* EXCEPT (shared)",
            "size(shared) AS n_shared",
            "xxhash64(size, prefix) AS group",
        )
        self._members = checkpoint(candidates)
        self._groups = checkpoint(
            self._members.groupBy("group", "size", "n_shared", "prefix").agg(
                F.min("node").alias("leader")
            )
        )

    def components(self) -> DataFrame:
        """Return each document's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        Pairs already known to be connected are skipped, so the number of comparisons for a large cluster of
        near-duplicates is roughly linear in its size.
        """
        texts = _shuffle_join(
            self._sets.select("digest", "size"), self._component_ids(), "digest", "left"
        )
        return _shuffle_join(self._documents, checkpoint(texts), "digest").select(
            F.col("id").alias(self._id_column),
            F.col("size").alias("n_shingles"),
            F.expr("if(size = 0, id, coalesce(component_id, id)) AS component_id"),
        )

    def representatives(self) -> DataFrame:
        """Return the row with the smallest id in each component, with its columns unchanged.

        If several texts share that id, one is selected deterministically.
        """
        keep_flags = Lookup(
            self._component_ids().selectExpr(
                "digest", "component_id", "digest = kept_digest AS stays"
            )
        )
        df = keep_flags.join(self._rows, ["digest"], "left").filter(
            "stays IS NULL OR stays AND id <=> component_id"
        )
        if self._ids_repeat:
            df = df.filter("stays IS NULL").unionByName(
                df.filter("stays").dropDuplicates(["digest"])
            )
        return unpack_columns(df)

    def membership(self) -> DataFrame:
        """Map each document id to ``text_id``: the smallest id with the same text, which is the id used in ``pairs``."""
        df = _shuffle_join(self._documents, self._texts, "digest")
        return df.select(
            F.col("id").alias(self._id_column), F.col("first_id").alias("text_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts: ``text_id``, the larger ``other_id`` and their ``similarity``."""
        edges = self._all_links()
        return edges.selectExpr(
            "least(id_a, id_b) AS text_id",
            "greatest(id_a, id_b) AS other_id",
            "similarity",
        )

    def link_counts(self) -> DataFrame:
        """Return each document's id and ``n_links``: how many other documents it matches, including exact duplicates."""
        near_counts = self._all_links().selectExpr(
            "stack(2, digest_a, copies_b, digest_b, copies_a) AS (digest, links)"
        )
        exact_counts = _shuffle_join(self._texts, self._sets, "digest").selectExpr(
            "digest", "if(size > 0, copies - 1, 0) AS links"
        )
        counts = checkpoint(
            exact_counts.unionByName(near_counts)
            .groupBy("digest")
            .agg(F.sum("links").alias("n_links"))
        )
        return _shuffle_join(self._documents, counts, "digest").select(
            F.col("id").alias(self._id_column), "n_links"
        )

    def _all_links(self) -> DataFrame:
        members = self._members.withColumn("component", F.lit(0))
        postings = _shuffle_join(
            self._postings(), _aggregate_by_component(members), "group"
        )
        edges = self._verify(
            self._expand(
                self._cell_pairs(postings, postings, "a.group <= b.group"), members
            )
        )
        node_attributes = _shuffle_join(
            self._members.select("node", "digest"), self._texts, "digest"
        )
        for side in "ab":
            aliases = (
                f"node AS {side}",
                f"digest AS digest_{side}",
                f"first_id AS id_{side}",
                f"copies AS copies_{side}",
            )
            edges = _shuffle_join(edges, node_attributes.selectExpr(*aliases), side)
        return edges

    def _component_ids(self) -> DataFrame:
        """Return ``component_id`` and ``kept_digest`` for each text with words that has duplicates or may have matches."""
        members = self._members.drop("prefix")
        seeded = checkpoint(
            with_connected_components(
                members, "node", self._verify(self._spokes()).select("a", "b")
            )
        )
        edges = self._verify(self._expand(self._unconnected_pairs(seeded), seeded))
        seeds = seeded.selectExpr("digest", "component AS seed")
        merged = with_connected_components(
            seeds, "seed", edges.select("component_a", "component_b")
        )

        texts = checkpoint(
            self._texts.select("digest", "first_id", "copies")
            .unionByName(
                self._sets.filter("size > 0").select("digest", "node"),
                allowMissingColumns=True,
            )
            .unionByName(merged.drop("seed"), allowMissingColumns=True)
            .groupBy("digest")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("first_id", "copies", "node", "component")
                )
            )
            .filter("component IS NOT NULL OR node IS NOT NULL AND copies > 1")
            .selectExpr("digest", "first_id", "coalesce(component, node) AS component")
        )
        representative = F.expr(
            "min(struct(first_id IS NULL, first_id, digest)) AS first"
        )
        labeled = _shuffle_join(
            texts,
            checkpoint(texts.groupBy("component").agg(representative)),
            "component",
        )
        return labeled.selectExpr(
            "digest", "first.first_id AS component_id", "first.digest AS kept_digest"
        )

    def _postings(self) -> DataFrame:
        """Build an inverted index with one row per group and prefix ``shingle``.

        ``previous`` is the preceding shingle, and ``rest`` counts the shared shingles from this position onward.
        """
        entries_sql = "transform(prefix, (shingle, place) -> struct(shingle, get(prefix, place - 1), n_shared - place))"
        return self._groups.selectExpr(
            "* EXCEPT (prefix)", f"inline({entries_sql}) AS (shingle, previous, rest)"
        )

    def _spokes(self) -> DataFrame:
        """Generate a small set of likely matches by pairing each text with its group's leader and its shingles' hubs.

        A shingle's hub is the leader of the group with the highest fraction of shared shingles, which is typically
        the original that the near-duplicates were edited from.
        """
        postings = self._postings()
        hub = F.expr(
            "max(struct(n_shared / size AS centrality, size, rest, leader)) AS hub"
        )
        hubs = checkpoint(
            postings.groupBy("shingle")
            .agg(hub, F.count("*").alias("groups"))
            .filter("groups > 1")
        )
        candidates = _shuffle_join(postings, hubs, "shingle").filter(
            self._suffices("least(rest, hub.rest)", "size + hub.size")
        )
        leaders = (
            candidates.select("group", "hub.leader")
            .union(self._groups.select("group", "leader"))
            .distinct()
        )
        leader_pairs = _shuffle_join(
            self._members.select("group", "node"), leaders, "group"
        )
        return leader_pairs.filter("node <> leader").selectExpr(
            "node AS a", "leader AS b"
        )

    def _unconnected_pairs(self, members: DataFrame) -> DataFrame:
        """Find candidate cell pairs across components, without self-joining the largest component of each shingle."""
        cells = checkpoint(_aggregate_by_component(members))
        cross_component_shingles = checkpoint(
            _shuffle_join(self._postings(), cells.select("group", "component"), "group")
            .groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                F.max_by("component", "count").alias("largest"),
                F.count("*").alias("components"),
            )
            .filter("components > 1")
        )
        postings = checkpoint(
            _shuffle_join(
                _shuffle_join(self._postings(), cross_component_shingles, "shingle"),
                cells,
                "group",
            )
        )
        unique_pair_filter = "b.component = b.largest OR a.component < b.component"
        return self._cell_pairs(
            postings.filter("component <> largest"), postings, unique_pair_filter
        )

    def _cell_pairs(
        self, left: DataFrame, right: DataFrame, predicate: str
    ) -> DataFrame:
        """Return the ``cell_a``, ``cell_b`` pairs that share a shingle, satisfy ``predicate`` and pass the filters.

        A pair only needs to be found at its first common shingle, where ``rest`` is an upper bound on the overlap.
        """
        condition = (
            F.expr(
                f"a.shingle = b.shingle AND ({predicate}) AND (a.previous = b.previous) IS NOT TRUE"
            )
            & self._suffices("least(a.rest, b.rest)", "a.size + b.size")
            & self._bitmaps_allow(
                "(a.all_bits[{0}] & ~b.any_bits[{0}]) | (b.all_bits[{0}] & ~a.any_bits[{0}])"
            )
        )
        cell_keys = "struct(a.group, a.component), struct(b.group, b.component)"
        candidates = _shuffle_join(
            left.selectExpr("struct(*) AS a"),
            right.selectExpr("struct(*) AS b"),
            condition,
        )
        return candidates.selectExpr(
            f"least({cell_keys}) AS cell_a", f"greatest({cell_keys}) AS cell_b"
        ).distinct()

    def _expand(self, cell_pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Expand cell pairs into the member pairs ``a``, ``b`` that pass the bitmap filter, with their components."""
        members_by_side = {
            side: members.selectExpr(
                f"struct(group, component) AS home_{side}",
                f"struct(node, size, n_shared, bits) AS {side}",
            )
            for side in "ab"
        }
        left_expanded = _shuffle_join(
            cell_pairs, members_by_side["a"], F.expr("cell_a = home_a")
        )
        condition = F.expr("cell_b = home_b AND (cell_a <> cell_b OR a.node < b.node)")
        return _shuffle_join(
            left_expanded,
            members_by_side["b"],
            condition & self._bitmaps_allow("a.bits[{0}] ^ b.bits[{0}]"),
        ).selectExpr(
            "a.node AS a",
            "b.node AS b",
            "cell_a.component AS component_a",
            "cell_b.component AS component_b",
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Keep the node pairs ``a``, ``b`` that meet the threshold and add their exact ``similarity``."""
        shingle_sets = self._sets.filter("prefix IS NOT NULL")
        for side in "ab":
            pairs = _shuffle_join(
                pairs,
                shingle_sets.selectExpr(
                    f"node AS {side}", f"size AS size_{side}", f"shared AS set_{side}"
                ),
                side,
            )
        overlap = "size(array_intersect(set_a, set_b))"
        edges = pairs.filter(self._suffices(overlap, "size_a + size_b"))
        return edges.withColumn(
            "similarity", F.expr(f"{overlap} / (size_a + size_b - {overlap})")
        )

    def _bitmaps_allow(self, diff_template: str) -> Column:
        """Build the bitmap filter condition. Each differing bit implies a shingle that is in only one of the two sets."""
        hamming_distance = " + ".join(
            f"bit_count({diff_template.format(word)})" for word in range(BITMAP_WORDS)
        )
        return self._suffices(
            f"(a.n_shared + b.n_shared - ({hamming_distance})) div 2", "a.size + b.size"
        )

    def _suffices(self, overlap: str, total_size: str) -> Column:
        """Check whether ``overlap`` meets the threshold for two sets whose sizes sum to ``total_size``."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return F.expr(
            f"({overlap}) * {numerator + denominator}L >= ({total_size}) * {numerator}L"
        )


def _aggregate_by_component(members: DataFrame) -> DataFrame:
    """Return one row per cell, i.e. per (group, component), with the bitwise AND and OR of its members' bitmaps."""
    bitmap_aggs = (
        F.array(*(agg_fn(F.col("bits")[word]) for word in range(BITMAP_WORDS))).alias(
            name
        )
        for name, agg_fn in (("all_bits", F.bit_and), ("any_bits", F.bit_or))
    )
    return members.groupBy("group", "component").agg(*bitmap_aggs)


def _shuffle_join(
    left: DataFrame, right: DataFrame, on: str | Column, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join. Both sides grow with the corpus, so broadcasting based on a size estimate is unsafe."""
    return left.join(right.hint("merge"), on, how)
