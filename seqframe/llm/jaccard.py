"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering.

Sets of very different sizes cannot be similar, so each set is compared only within its size band
and the next larger one. Within a band, sets that share a blocking key (a shingle) are partitioned
into tiles of bounded size. In each tile, the Hamming distance between two hashed bitmaps gives an
upper bound on the sets' overlap. Only candidate pairs that can still meet the threshold are
verified by intersecting their sorted arrays.

The result is exact, apart from collisions between 64-bit shingle hashes:

- A set with too many shingles unique to its document cannot match any other and is pruned.
  Counting three eighths of the hash space is enough to establish this for most documents.
- Identical sets are deduplicated before the join and represented by their smallest id.
- Prefix filtering uses a set's rarest shingles as blocking keys. Similar sets must share one.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from seqframe.llm.components import connected_components
from seqframe.llm.frames import (
    SaveFn,
    reduce_partitions,
    join_documents,
    deduplicate_by_id,
    salted_join,
    save_result,
    scratch_tables,
)
from seqframe.llm.texts import (
    Words,
    find_sorted,
    hash_windows,
    apply_text_kernel,
    make_struct_array,
    enumerate_windows,
)
from seqframe.operators.arrow import to_list_array

_SET_SCHEMA = (
    "n_shingles long, digest binary, shingles array<long>, "
    "signatures array<struct<band int, is_guest boolean, bitmap array<long>>>"
)
_JOIN_KEY = ("shingle", "band")
_TILE_FIELDS = (
    "doc_id",
    "label",
    "is_probe",
    "is_guest",
    "n_shingles",
    "rest",
    "bitmap",
)
_LEADER_KEYS = 3
_MAX_BITMAP_WORDS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose Jaccard similarity is at least `threshold`.

    Shingles are sequences of `shingle_words` words, with ASCII letters lowercased. A shorter text
    forms a single shingle. `tile_side`, the number of sets along each side of a tile, does not
    affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    tile_side: int = 256

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 and self.tile_side > 0
        ):
            raise ValueError(f"impossible settings: {self}")

    def reached(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ):
        """Check if `overlap` meets the threshold for these set sizes, using exact integer math."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * ratio.denominator
            >= (size + other_size - overlap) * ratio.numerator
        )

    @property
    def band_growth(self) -> float:
        """The maximum size ratio of matching sets, plus a margin so rounding cannot lose a match."""
        return 1.01 / self.threshold


class JaccardJoinResult(NamedTuple):
    """The set assignments and matching pairs produced by `jaccard_join`.

    `members`: `doc_id`, `n_shingles` and `set_id`, the smallest id with the same non-empty set.
    `links`: all matching pairs of set ids `a` < `b`, with their `overlap` and `jaccard` similarity.
    """

    members: DataFrame
    links: DataFrame


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the connected component.

    A first pass compares each set with only a few leaders, which connects large clusters of
    near-duplicates in linear time. The full join then skips pairs that are already connected. Only
    large groups of sets just below the threshold still cost one bitmap comparison per pair.

    Null, empty and blank texts have no shingles and match nothing; long texts are not truncated.
    Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are
    ignored. Empty input gives empty output.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as save:
        joiner = _JaccardJoiner(docs, similarity, save)
        components = connected_components(
            save(joiner.links_to_leaders(), heavy=True), save
        )
        cross_edges = save(joiner.links_across(components).select("a", "b"), heavy=True)
        if not cross_edges.isEmpty():
            components = connected_components(cross_edges.union(components), save)
        return save_result(joiner.members(components, "component_id"), "similar-groups")


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Find all pairs of distinct shingle sets that meet the similarity threshold.

    A cluster of n near-duplicates yields about n * n / 2 pairs; `cluster_near_duplicates` avoids
    enumerating them. Nulls, blank texts and duplicate ids are handled as in that function.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as save:
        joiner = _JaccardJoiner(docs, similarity, save)
        empty_components = docs.sparkSession.range(0).selectExpr(
            "id AS node", "id AS root"
        )
        return JaccardJoinResult(
            save_result(joiner.members(empty_components, "set_id"), "equal-sets"),
            save_result(
                joiner.links_across(empty_components), "jaccard-links", heavy=True
            ),
        )


class _JaccardJoiner:
    """Materialized shingle sets for one join. `components` arguments hold those found so far."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig, save: SaveFn):
        self.similarity, self.save = similarity, save
        texts = deduplicate_by_id(docs).select(col("doc_id").cast("long"), "text")
        n_private = zeroifnull("n_private")
        set_struct = apply_text_kernel(
            partial(_build_set_signatures, similarity=similarity),
            _SET_SCHEMA,
            "text",
            n_private,
        )
        self.documents = save(
            join_documents(texts, save(self._private_counts(texts), heavy=True), "left")
            .select("doc_id", n_private.alias("n_private"), set_struct.alias("set"))
            .select("doc_id", "n_private", "set.*"),
            heavy=True,
        )
        self.linkable = self.documents.filter("digest IS NOT NULL")
        self.classes = save(
            self.linkable.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("n_rows")
            )
        )
        self.sets = save(
            self.linkable.join(self.classes, "doc_id", "left_semi"), heavy=True
        )

    def members(self, components: DataFrame, label_col: str) -> DataFrame:
        """Label each document with its set's component, or with its own id if it was pruned."""
        labels = _with_component_labels(self.classes, components).drop("doc_id")
        candidate_docs = self.linkable.select("doc_id", "n_shingles", "digest")
        pruned_docs = self.documents.filter("digest IS NULL").select(
            "doc_id", "n_shingles", "doc_id"
        )
        return (
            salted_join(candidate_docs, labels, ["digest"], ["doc_id"])
            .select("doc_id", "n_shingles", col("label").alias(label_col))
            .union(pruned_docs)
        )

    def links_to_leaders(self) -> DataFrame:
        """Find a subset of the matches by comparing sets with two leaders per block.

        Sets are blocked on their smallest hashes. The leaders are the set with the fewest shingles
        unique to its document and a pseudorandom one.
        """
        blocking_keys = self.sets.select(
            "doc_id",
            "n_private",
            col("doc_id").alias("label"),
            col("n_shingles").alias("rest"),
            col("signatures.band").alias("bands"),
            explode(F.slice("shingles", 1, _LEADER_KEYS)).alias("shingle"),
        )
        blocking_keys = self.save(_explode_bands(blocking_keys))
        typical_leader = min_by("doc_id", struct("n_private", "doc_id"))
        random_leader = min_by("doc_id", xxhash64("doc_id", "shingle"))
        blocks = blocking_keys.groupBy("shingle", "band").agg(
            count("*").alias("n_rows"),
            lit(2).alias("n_probes"),
            bit_xor(xxhash64("doc_id")).alias("roster"),
            array(typical_leader, random_leader).alias("leaders"),
        )
        members = salted_join(
            blocking_keys, self.save(blocks.filter("n_rows > 1")), _JOIN_KEY, ["doc_id"]
        )
        return self._links(members, array_contains("leaders", col("doc_id")))

    def links_across(self, components: DataFrame) -> DataFrame:
        """Find all cross-component matches. Probes are sets outside a block's largest component."""
        blocking_keys = self.save(
            _explode_bands(self._rarest_shingles(components)), heavy=True
        )
        blocks = (
            blocking_keys.groupBy("shingle", "band", "label")
            .agg(
                count("*").alias("n_sets"), bit_xor(xxhash64("doc_id")).alias("roster")
            )
            .groupBy("shingle", "band")
            .agg(
                F.sum("n_sets").alias("n_rows"),
                (F.sum("n_sets") - F.max("n_sets")).alias("n_probes"),
                bit_xor("roster").alias("roster"),
                max_by("label", struct("n_sets", "label")).alias("largest"),
            )
        )
        members = salted_join(
            blocking_keys,
            self.save(blocks.filter("n_probes > 0")),
            _JOIN_KEY,
            ["doc_id"],
        )
        return self._links(members, col("label") != col("largest"))

    def _private_counts(self, texts: DataFrame) -> DataFrame:
        """Compute a lower bound on the number of shingles unique to each document."""
        sample_shingles = partial(
            _counted_shingles, width=self.similarity.shingle_words
        )
        return (
            texts.select(
                "doc_id",
                explode(apply_text_kernel(sample_shingles, "array<long>", "text")),
            )
            .groupBy("col")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_documents"))
            .filter("n_documents = 1")
            .groupBy("doc_id")
            .agg(count("*").alias("n_private"))
        )

    def _rarest_shingles(self, components: DataFrame) -> DataFrame:
        """Prefix-filter to shingles that could be the rarest one shared in a cross-component match.

        `rest` counts the set's shingles from the current one onward, ordered rarest first, so it
        is an upper bound on the overlap.
        """
        postings = _with_component_labels(self.sets, components).select(
            "doc_id", "label", "n_shingles", explode("shingles").alias("shingle")
        )
        cross_component_shingles = self.save(
            postings.groupBy("shingle")
            .agg(
                count("*").alias("n_rows"),
                F.min("n_shingles").alias("smallest"),
                (F.min("label") < F.max("label")).alias("is_contested"),
            )
            .filter("is_contested"),
            heavy=True,
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("n_rows"), "shingle"
        )
        max_overlap = col("rest")
        size = col("n_shingles")
        shingles = self.sets.select("doc_id", explode("shingles").alias("shingle"))
        sizes = self.sets.select(
            "doc_id", "n_shingles", col("signatures.band").alias("bands")
        )
        return (
            salted_join(shingles, cross_component_shingles, ["shingle"], ["doc_id"])
            .withColumn("rest", row_number().over(frequency_window).cast("long"))
            .join(_with_component_labels(sizes, components), "doc_id")
            .filter(
                self.similarity.reached(
                    max_overlap, size, greatest(max_overlap, "smallest")
                )
            )
            .select("doc_id", "label", "rest", "bands", "shingle")
        )

    def _links(self, members: DataFrame, is_probe: Column) -> DataFrame:
        """Match each block's probes against its members, searching identical blocks only once."""
        members = members.groupBy(
            "roster", "band", "n_rows", "n_probes", "doc_id", "label"
        ).agg(F.max("rest").alias("rest"), F.max(is_probe).alias("is_probe"))
        signatures = self.sets.select("doc_id", "n_shingles", inline("signatures"))
        member_signatures = self.save(members.join(signatures, ["doc_id", "band"]))
        candidate_pairs = self.save(self._search_tiles(member_signatures))

        pairs_with_sets = candidate_pairs
        for side, other_side in (("member", "probe"), ("probe", "member")):
            sets = self.sets.selectExpr(f"doc_id AS {side}", f"shingles AS {side}_set")
            counts = reduce_partitions(
                candidate_pairs.groupBy(side).agg(count("*").alias("n_rows"))
            )
            pairs_with_sets = salted_join(
                pairs_with_sets, sets, [side], [other_side], counts=counts
            )
        pair_overlaps = pairs_with_sets.selectExpr(
            "least(probe, member) AS a",
            "greatest(probe, member) AS b",
            "probe_set",
            "member_set",
        ).mapInArrow(
            partial(map, _compute_intersection_sizes),
            "a long, b long, overlap long, total long",
        )
        overlap, total = col("overlap"), col("total")
        return pair_overlaps.filter(self.similarity.reached(overlap, total, 0)).select(
            "a", "b", "overlap", (overlap / (total - overlap)).alias("jaccard")
        )

    def _search_tiles(self, members: DataFrame) -> DataFrame:
        """Return candidate (`probe`, `member`) pairs whose overlap bounds meet the threshold."""
        n_tile_rows = ceil(col("n_probes") / self.similarity.tile_side)
        n_tile_cols = ceil(col("n_rows") / self.similarity.tile_side)

        def assign_tiles(
            rows: DataFrame,
            prefix: str,
            hashed_axis: tuple[str, Column],
            replicated_axis: tuple[str, Column],
        ):
            return rows.select(
                "roster",
                "band",
                pmod(xxhash64("doc_id"), hashed_axis[1]).alias(hashed_axis[0]),
                explode(sequence(lit(0), replicated_axis[1] - 1)).alias(
                    replicated_axis[0]
                ),
                *(col(field).alias(f"{prefix}_{field}") for field in _TILE_FIELDS),
            )

        tiled_probes = assign_tiles(
            members.filter("is_probe"),
            "p",
            ("row", n_tile_rows),
            ("column", n_tile_cols),
        )
        tiled_members = assign_tiles(
            members, "m", ("column", n_tile_cols), ("row", n_tile_rows)
        )
        sizes = col("p_n_shingles"), col("m_n_shingles")
        # Each differing bit implies at least one shingle in the sets' symmetric difference.
        xor_popcounts = zip_with(
            "p_bitmap", "m_bitmap", lambda p, m: bit_count(p.bitwiseXOR(m))
        )
        max_overlap = shiftright(
            sum(sizes) - aggregate(xor_popcounts, lit(0), lambda acc, n: acc + n), 1
        )
        is_candidate = (
            expr("p_label != m_label AND NOT (p_is_guest AND m_is_guest)")
            & expr("NOT m_is_probe OR p_doc_id < m_doc_id")
            & self.similarity.reached(least("p_rest", "m_rest"), *sizes)
        )
        return (
            tiled_probes.join(
                tiled_members.hint("merge"), ["roster", "band", "row", "column"]
            )
            .filter(is_candidate & self.similarity.reached(max_overlap, *sizes))
            .selectExpr("p_doc_id AS probe", "m_doc_id AS member")
            .distinct()
        )


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, col("doc_id") == col("node"), "left")
    return joined.select(*rows.columns, coalesce("root", "doc_id").alias("label"))


def _explode_bands(blocking_keys: DataFrame) -> DataFrame:
    return blocking_keys.withColumn("band", explode("bands")).drop("bands")


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the text index of each hash."""
    words = Words.of(pc.ascii_lower(texts))
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0)
    text_indices, positions, window_starts = enumerate_windows(
        words.counts + pad_lengths, width
    )
    shingles = hash_windows(padded, width)[window_starts].view(np.int64)
    for text_shingles in np.split(shingles, np.flatnonzero(positions == 0)):
        text_shingles.sort()
    is_distinct = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_distinct], text_indices[is_distinct]


def _counted_shingles(texts: pa.Array, width: int) -> pa.ListArray:
    shingles, text_indices = _build_shingle_sets(texts, width)
    is_sampled = shingles & 7 < 3
    return to_list_array(
        shingles[is_sampled],
        np.bincount(text_indices[is_sampled], minlength=len(texts)),
    )


def _build_set_signatures(
    texts: pa.Array, n_private: pa.Array, similarity: SimilarityConfig
) -> pa.StructArray:
    """Return each set's size, plus its digest, shingles and signatures unless it is pruned."""
    shingles, text_indices = _build_shingle_sets(texts, similarity.shingle_words)
    sizes = np.bincount(text_indices, minlength=len(texts))
    max_overlap = sizes - n_private.to_numpy()
    is_candidate = (sizes > 0) & similarity.reached(max_overlap, sizes, max_overlap)
    shingles = shingles[is_candidate[text_indices]]
    lengths = sizes * is_candidate
    sets = np.split(shingles, np.cumsum(lengths)[:-1])

    primary_bands = (
        np.log(sizes[is_candidate]) / math.log(similarity.band_growth)
    ).astype(np.int32)
    is_upper_band = np.tile([False, True], len(primary_bands))
    bands = np.repeat(primary_bands, 2) + is_upper_band
    bitmaps = [
        _build_bitmap(sets[row], similarity.band_growth ** (band + 1))
        for row, band in zip(np.repeat(np.flatnonzero(is_candidate), 2), bands)
    ]
    signatures = make_struct_array(
        band=bands,
        is_guest=is_upper_band,
        bitmap=pa.array(bitmaps, pa.list_(pa.int64())),
    )
    digests = [
        hashlib.sha256(shingle_set).digest()[:16] if len(shingle_set) else None
        for shingle_set in sets
    ]
    return make_struct_array(
        n_shingles=sizes,
        digest=pa.array(digests, pa.binary()),
        shingles=to_list_array(shingles, lengths),
        signatures=to_list_array(signatures, 2 * is_candidate),
    )


def _build_bitmap(shingles: np.ndarray, max_set_size: float) -> np.ndarray:
    """Hash `shingles` into a bitmap sized at two bits per shingle of the band's largest set.

    Capping the size is safe: fewer bits only loosen the overlap bound.
    """
    bits = np.zeros(64 * min(math.ceil(max_set_size / 32), _MAX_BITMAP_WORDS), bool)
    bits[shingles % len(bits)] = True
    return np.packbits(bits).view(np.int64)


def _compute_intersection_sizes(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each pair's intersection size and the sum of its two set sizes."""
    left = pairs["probe_set"]
    right = pairs["member_set"]
    overlaps = [
        len(find_sorted(x.values.to_numpy(), y.values.to_numpy())[0])
        for x, y in zip(left, right)
    ]
    total = pc.add(left.value_lengths(), right.value_lengths()).cast(pa.int64())
    columns = {"overlap": pa.array(overlaps, pa.int64()), "total": total}
    return pa.record_batch({"a": pairs["a"], "b": pairs["b"], **columns})
