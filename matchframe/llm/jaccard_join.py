"""Groups of near-duplicate documents by an exact Jaccard self-join on parity sketches.

1. Every document is sketched in each size band where it may have a partner.
2. The pigeonhole join brings together the documents that share one of their rarest sketch segments. Segments
   with the same first document form one *cell*, so that a pair meets a few times and not once per segment.
3. Within a cell, pairs whose parity bits differ too much are ruled out, and the rest verified on their texts.

A cell may hold a third of the corpus, so its pairs are never listed. A first sweep compares its members with
their most typical one. Later sweeps compare only members that are still outside the cell's largest group, tile
by tile, and verify a growing number of their nearest candidates. They end when no candidate is left untried.

Pages that share a template but don't link would all stay outsiders. So in a crowded cell, each group's shingles
that also occur outside it are counted first. That count bounds a member's overlap with any partner, and with it the
partner's size: its *reach*. Members that reach nobody leave the cell, and no pair out of reach is verified.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.documents import LOSSLESS_JSON_OPTIONS
from matchframe.llm.batches import (
    Batches,
    bytes_and_offsets,
    limit_batches_to_slice_size,
    slice_batches,
)
from matchframe.llm.components import connected_components
from matchframe.llm.frames import (
    select_id_and_text,
    checkpoint_to_storage,
    checkpoint_ids,
)
from matchframe.llm.parity_sketch import BAND_BITS, Similarity
from matchframe.operators.skew import join_lookup, hash_sample_filter
from matchframe.operators.versions import top_per_group
from matchframe.sources.workspace import create_scratch_workspace, scratch_scope

THRESHOLD = 0.75
SHINGLE_WORDS = 5
TILE_SIDE = 1024

_CELL_KEYS = ["band", "leader"]
# Segment frequencies are estimated from one document in so many. They order the work and change no result.
_FREQUENCY_STRIDE = 32
_MAX_FREQUENT_SEGMENTS = 250_000
_INITIAL_CANDIDATES = 32
_MAX_EARLIER_CELLS = 8
# Counting a member's shingles costs about as much as comparing its sketch with thousands, or verifying a few pairs.
# So a cell is crowded from this many outsiders on, or from this many that their sketches put near its hub.
_LARGE_CELL_THRESHOLD = 4096
_NEAR_MISS_THRESHOLD = 16
_UNBOUNDED_SIZE = 2**62


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, and ``component_id``, the least id that it reaches by links.

    Words are split at ASCII white space, with A to Z lower-cased. A text with fewer than ``shingle_words`` is
    one shingle. Two documents link if the Jaccard index of their whole shingle sets is ``threshold`` or more.
    A null, empty or blank text has no shingles and links with nothing. So does a row without an id, whose
    component is null. Rows with the same id are one node with the links of all their texts. No other column is
    read, so none can clash, and an empty table gives no rows.

    A task compares about ``tile_side`` sketches with as many others at a time. ``docs`` is read several times.
    """
    if not 0 < threshold <= 1 or min(shingle_words, tile_side) < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and both counts at least 1"
        )
    similarity = Similarity(Fraction(threshold).limit_denominator(10**6), shingle_words)
    docs, result = select_id_and_text(docs), create_scratch_workspace(docs.sparkSession)
    with scratch_scope(), limit_batches_to_slice_size(docs.sparkSession):
        sketches = checkpoint_to_storage(_build_sketches(docs, similarity))
        linkable = sketches.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
        groups = _cluster_documents(
            docs.filter(F.isnotnull("doc_id")), linkable, similarity, tile_side
        )
        rows = sketches.filter("is_own_band").join(groups, "doc_id", "left")
        component = F.coalesce("component_id", "doc_id").alias("component_id")
        return checkpoint_ids(rows.select("doc_id", "n_shingles", component), result)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row of each group of :func:`near_duplicate_groups`, that with the least id, with all its columns.

    Of several rows with that id, the first by text and then by its other columns stays, even if they have no words.
    Rows without an id all stay.
    """
    groups = near_duplicate_groups(docs, threshold, shingle_words)
    followers = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    rows = docs.filter(F.isnotnull("doc_id")).join(followers, "doc_id", "left_anti")
    boxed = rows.select("doc_id", F.struct("*").alias("row"))
    order = [
        F.asc_nulls_last("row.text"),
        F.to_json(F.col("row").dropFields("text"), LOSSLESS_JSON_OPTIONS),
    ]
    firsts = top_per_group(boxed, ["doc_id"], order, 1, "place").select("row.*")
    return docs.filter(F.isnull("doc_id")).unionByName(firsts)


def _cluster_documents(
    docs: DataFrame, sketches: DataFrame, similarity: Similarity, tile_side: int
) -> DataFrame:
    """The ``component_id`` of every ``doc_id`` that isn't the least of its group."""
    sets = sketches.filter("is_own_band").select("doc_id", "digest")
    originals = checkpoint_ids(
        sets.groupBy("digest").agg(F.min("doc_id").alias("original"))
    )
    copies = (
        sets.join(originals, "digest")
        .filter(F.col("doc_id") != F.col("original"))
        .select("doc_id", "original")
    )

    cells = _pigeonhole_join(docs, similarity, _estimate_frequencies(docs, similarity))
    members = checkpoint_ids(cells).join(
        originals, F.col("doc_id") == F.col("original"), "left_semi"
    )
    members = checkpoint_ids(_with_earlier_cells(members))

    spokes = checkpoint_to_storage(
        _compare_sketches(
            _build_tiles(_select_hub_probes(members), sketches, tile_side),
            similarity,
            2 * tile_side,
        )
    )
    groups = connected_components(
        _verify(spokes, docs, similarity).union(checkpoint_ids(copies))
    )
    candidates = min(_INITIAL_CANDIDATES, max(tile_side // 4, 1))
    members = _filter_by_size_bound(
        members,
        _find_skewed_cells(members, spokes, groups),
        groups,
        docs,
        sketches,
        similarity,
    )
    while True:
        tiles = _build_tiles(
            _select_cross_component_probes(members, groups), sketches, tile_side
        )
        pairs = checkpoint_to_storage(_compare_sketches(tiles, similarity, candidates))
        found, unfinished = pairs.agg(F.count("*"), F.count_if("has_more")).first()
        if found and (links := _verify(pairs, docs, similarity)).count():
            groups = connected_components(groups.union(links))
        if not unfinished:
            return groups
        members = checkpoint_ids(
            members.join(pairs.filter("has_more"), _CELL_KEYS, "left_semi")
        )
        candidates *= _INITIAL_CANDIDATES


def _build_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """A row per document and band. ``digest`` is equal for equal shingle sets."""

    def sketch(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            rows = []
            for at, shingles in enumerate(similarity.shingle_sets(batch["text"])):
                size = len(shingles)
                digest = xxhash.xxh3_128_digest(shingles)
                bands = similarity.bands(len(shingles))
                for band in bands:
                    rows.append(
                        (
                            at,
                            size,
                            digest,
                            band,
                            band == bands[-1],
                            similarity.parity_bits(shingles, band),
                        )
                    )
            owners, *columns = map(pa.array, zip(*rows))
            names = ["doc_id", "n_shingles", "digest", "band", "is_own_band", "parity"]
            yield pa.record_batch([batch["doc_id"].take(owners), *columns], names)

    schema = "doc_id bigint, n_shingles bigint, digest binary, band bigint, is_own_band boolean, parity binary"
    return docs.mapInArrow(sketch, schema)


@dataclass(frozen=True)
class _SegmentFrequencies:
    """The most frequent segments by ascending key: how often each was seen, and the first document that had it."""

    keys: np.ndarray
    counts: np.ndarray
    leaders: np.ndarray

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's count, 0 unless it is frequent, and its leader if it is."""
        at = self.keys.searchsorted(keys)
        return self.counts[at] * (self.keys[at] == keys), self.leaders[at]


def _estimate_frequencies(
    docs: DataFrame, similarity: Similarity
) -> _SegmentFrequencies:
    def segments(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            keys = [
                np.concatenate(
                    [
                        similarity.segments(shingles, band)[0]
                        for band in similarity.bands(len(shingles))
                    ]
                )
                for shingles in similarity.shingle_sets(batch["text"])
            ]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(own) for own in keys])
            yield pa.record_batch({"key": np.concatenate(keys), "doc_id": ids})

    seen = docs.filter(hash_sample_filter(_FREQUENCY_STRIDE, ["doc_id"])).mapInArrow(
        segments, "key bigint, doc_id bigint"
    )
    counted = seen.groupBy("key").agg(
        F.count("*").alias("seen"), F.min("doc_id").alias("leader")
    )
    top = (
        counted.filter(F.col("seen") >= 3)
        .orderBy(F.desc("seen"), "key")
        .limit(_MAX_FREQUENT_SEGMENTS)
    )
    # An entry past every key saves lookups a test of the bounds.
    columns = zip(top.toArrow().sort_by("key").columns, (np.iinfo(np.int64).max, 0, 0))
    return _SegmentFrequencies(
        *[np.append(column.to_numpy(), last) for column, last in columns]
    )


def _pigeonhole_join(
    docs: DataFrame, similarity: Similarity, frequencies: _SegmentFrequencies
) -> DataFrame:
    """The members of each cell, with the number of ``shared`` segments that brought them there.

    Similar documents share a cell. A frequent segment's leader is known beforehand, so its rows are salted
    and no task has to gather them.
    """

    def rarest(shingles: np.ndarray, band: int) -> np.ndarray:
        needed = similarity.segments_needed(len(shingles), band) if len(shingles) else 0
        keys, held = similarity.segments(shingles, band)
        keys = keys[np.lexsort((-held, frequencies.of(keys)[0]))]
        if len(keys) < needed:
            keys = np.concatenate([keys, similarity.empty_segments(shingles, band)])
        return keys[:needed]

    def offer(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            chosen = [
                np.concatenate(
                    [rarest(shingles, band) for band in similarity.bands(len(shingles))]
                )
                for shingles in similarity.shingle_sets(batch["text"])
            ]
            keys = np.concatenate(chosen)
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(own) for own in chosen])
            counts, leaders = frequencies.of(keys)
            salted = np.where(counts > 0, keys ^ (ids << BAND_BITS), keys)
            yield pa.record_batch(
                {
                    "key": salted,
                    "doc_id": ids,
                    "leader": pa.array(leaders, mask=counts == 0),
                }
            )

    same_key = Window.partitionBy("key")
    offers = docs.mapInArrow(offer, "key bigint, doc_id bigint, leader bigint")
    met = offers.withColumns(
        {
            "first": F.min("doc_id").over(same_key),
            "holders": F.count("*").over(same_key),
        }
    )
    band = F.col("key").bitwiseAND(2**BAND_BITS - 1)
    leader = F.coalesce("leader", "first")
    return (
        met.filter(F.isnotnull("leader") | (F.col("holders") > 1))
        .groupBy(band.alias("band"), leader.alias("leader"), "doc_id")
        .agg(F.count("*").alias("shared"))
    )


def _with_earlier_cells(members: DataFrame) -> DataFrame:
    """Name the first few cells that a member is in before this one. Pairs that met there needn't meet again."""
    before = (
        Window.partitionBy("doc_id")
        .orderBy("leader", "band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return members.withColumn(
        "earlier",
        F.slice(
            F.collect_list(F.xxhash64(*_CELL_KEYS)).over(before), 1, _MAX_EARLIER_CELLS
        ),
    )


def _select_hub_probes(members: DataFrame) -> DataFrame:
    """The members of cells with several, where the probe is the one that shares most segments."""
    hub = F.max_by("doc_id", F.struct("shared", F.bitwise_not("doc_id")))
    cells = (
        members.groupBy(_CELL_KEYS)
        .agg(hub.alias("hub"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    roles = {
        "component_id": F.col("doc_id"),
        "is_probe": F.col("doc_id") == F.col("hub"),
        "probes": F.lit(1),
    }
    roles["reach"] = F.lit(_UNBOUNDED_SIZE)
    # Each cell has a hub of its own, so no earlier cell can stand in for it.
    return members.join(checkpoint_ids(cells), _CELL_KEYS).withColumns(
        {**roles, "earlier": F.slice("earlier", 1, 0)}
    )


def _with_component_ids(members: DataFrame, groups: DataFrame) -> DataFrame:
    return members.join(groups, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _lookup_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the rows in ``ids``. Written, those have a known size, so for a few the corpus isn't shuffled."""
    return checkpoint_to_storage(
        docs.join(checkpoint_ids(ids.distinct()), "doc_id").dropDuplicates()
    )


def _find_skewed_cells(
    members: DataFrame, spokes: DataFrame, groups: DataFrame
) -> DataFrame:
    def with_outsiders(rows: DataFrame, least: int) -> DataFrame:
        parts = (
            _with_component_ids(rows, groups)
            .groupBy(*_CELL_KEYS, "component_id")
            .count()
        )
        outsiders = (F.sum("count") - F.max("count")).alias("outsiders")
        return (
            parts.groupBy(_CELL_KEYS).agg(outsiders).filter(F.col("outsiders") >= least)
        )

    near_hubs = spokes.withColumnRenamed("other", "doc_id")
    return checkpoint_ids(
        with_outsiders(members, _LARGE_CELL_THRESHOLD).union(
            with_outsiders(near_hubs, _NEAR_MISS_THRESHOLD)
        )
    )


def _filter_by_size_bound(
    members: DataFrame,
    crowded: DataFrame,
    groups: DataFrame,
    docs: DataFrame,
    sketches: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """The members that may link with another group of their cell, each with the ``reach`` of its partners' sizes.

    Of two that link, the smaller one reaches at least its own size. Those that do are marked ``reaches_peers``.
    """
    unbounded = members.withColumns(
        {"reach": F.lit(_UNBOUNDED_SIZE), "reaches_peers": F.lit(True)}
    )
    if crowded.isEmpty():
        return unbounded

    crowd = checkpoint_to_storage(members.join(crowded, _CELL_KEYS, "left_semi"))
    texts = _lookup_texts(docs, _with_component_ids(crowd.select("doc_id"), groups))
    shared = join_lookup(
        texts.drop("text").distinct(),
        _count_shared_shingles(texts, similarity),
        ["component_id"],
        ["doc_id"],
    )
    # An id may have several texts. Their least size gives a bound that holds for each.
    sizes = sketches.groupBy("doc_id").agg(F.min("n_shingles").alias("size"))
    reach = similarity.largest_partner(F.col("size"), F.col("count")).alias("reach")
    crowd = checkpoint_ids(
        crowd.join(
            shared.join(sizes, "doc_id").select("doc_id", "size", reach), "doc_id"
        )
    )
    limits = checkpoint_ids(
        crowd.groupBy(_CELL_KEYS).agg(
            F.min("size").alias("smallest"), F.max("reach").alias("furthest")
        )
    )
    hopeful = crowd.join(limits, _CELL_KEYS).filter(
        "reach >= smallest AND size <= furthest"
    )
    bounded = hopeful.selectExpr(
        *members.columns, "reach", "reach >= size AS reaches_peers"
    )
    return checkpoint_to_storage(
        unbounded.join(crowded, _CELL_KEYS, "left_anti").unionByName(bounded)
    )


def _count_shared_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Per ``component_id``, the ``count`` of its distinct shingles that also occur under another."""

    def spell_out(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            sets = similarity.shingle_sets(batch["text"])
            owners = np.repeat(
                batch["component_id"].to_numpy(), [len(own) for own in sets]
            )
            yield pa.record_batch(
                {"component_id": owners, "shingle": np.concatenate(sets).view(np.int64)}
            )

    held = checkpoint_to_storage(
        texts.mapInArrow(spell_out, "component_id bigint, shingle bigint").distinct()
    )
    spread = held.groupBy("shingle").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("holders")
    )
    private = spread.filter("holders = 1").selectExpr("component_id", "-1")
    signed = held.selectExpr("component_id", "1 AS sign").union(private)
    return checkpoint_to_storage(
        signed.groupBy("component_id").agg(F.sum("sign").alias("count"))
    )


def _select_cross_component_probes(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of cells that may still link two groups.

    Every such link has an end outside the cell's largest group, and an end that reaches its peers. The probes are
    whichever of these two kinds the cell has fewer of.
    """
    placed = _with_component_ids(members, groups)
    parts = placed.groupBy(*_CELL_KEYS, "component_id").agg(
        F.count("*").alias("part"), F.count_if("reaches_peers").alias("reaching")
    )
    cells = parts.groupBy(_CELL_KEYS).agg(
        F.max_by("component_id", F.struct("part", "component_id")).alias("largest"),
        F.sum("part").alias("size"),
        F.sum("reaching").alias("reaching"),
        F.least(F.sum("part") - F.max("part"), F.sum("reaching")).alias("probes"),
    )
    divided = placed.join(checkpoint_ids(cells.filter(F.col("probes") > 0)), _CELL_KEYS)
    return divided.withColumn(
        "is_probe",
        F.expr("if(probes = reaching, reaches_peers, component_id <> largest)"),
    )


def _build_tiles(members: DataFrame, sketches: DataFrame, tile_side: int) -> DataFrame:
    """Cut each cell into tiles of some probes and some members, so that each such pair lies in one tile."""
    # Long documents have long sketches, so their tiles hold fewer of them.
    side = F.greatest(F.least(F.lit(tile_side), F.pow(2, 22 - F.col("band"))), F.lit(1))
    rows, columns = (F.ceil(F.col(count) / side) for count in ("probes", "size"))
    own_row, own_column = (
        F.pmod(F.xxhash64("doc_id"), count) for count in (rows, columns)
    )

    def place(row: Column, column: Column, probing: bool) -> Column:
        return F.struct(
            row.alias("tile_row"),
            column.alias("tile_column"),
            F.lit(probing).alias("probing"),
        )

    as_member = F.transform(
        F.sequence(F.lit(0), rows - 1), lambda row: place(row, own_column, False)
    )
    as_probe = F.transform(
        F.sequence(F.lit(0), columns - 1), lambda column: place(own_row, column, True)
    )
    places = F.when(F.col("is_probe"), F.concat(as_member, as_probe)).otherwise(
        as_member
    )
    entry = F.struct(
        "doc_id",
        "component_id",
        "n_shingles",
        "reach",
        "probing",
        "is_probe",
        "earlier",
        "parity",
    )
    dealt = members.join(sketches, ["doc_id", "band"]).select("*", F.inline(places))
    return dealt.groupBy(*_CELL_KEYS, "tile_row", "tile_column").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )


def _compare_sketches(
    tiles: DataFrame, similarity: Similarity, candidates: int
) -> DataFrame:
    """For each probe and tile, the nearest ``candidates`` in other groups that the sketches don't rule out.

    A pair is left to the first cell that both are in, and of two probes to the one with the greater id.
    ``has_more`` marks a probe that has further ones, which the next sweep takes up.
    """

    def compare(batches: Batches) -> Batches:
        for batch in batches:
            entries = batch["entries"].flatten()
            ids, groups, sizes, reaches, probing, is_probe, earlier = (
                entries.field(name).to_numpy(zero_copy_only=False)
                for name in (
                    "doc_id",
                    "component_id",
                    "n_shingles",
                    "reach",
                    "probing",
                    "is_probe",
                    "earlier",
                )
            )
            parity, parity_offsets = bytes_and_offsets(entries.field("parity"))
            found = []
            for tile, (start, stop) in enumerate(
                pairwise(batch["entries"].offsets.to_pylist())
            ):
                bits = (
                    parity[parity_offsets[start] : parity_offsets[stop]]
                    .view(np.uint64)
                    .reshape(stop - start, -1)
                )
                others = np.flatnonzero(~probing[start:stop]) + start
                their_bits = bits[others - start]
                their_groups = groups[others]
                their_sizes = sizes[others]
                for probe in np.flatnonzero(probing[start:stop]) + start:
                    distances = np.bitwise_count(their_bits ^ bits[probe - start]).sum(
                        axis=1, dtype=np.int64
                    )
                    at_least = np.maximum(distances, abs(their_sizes - sizes[probe]))
                    possible = at_least <= similarity.widest_difference(
                        their_sizes + sizes[probe]
                    )
                    possible &= (their_sizes <= reaches[probe]) & (
                        sizes[probe] <= reaches[others]
                    )
                    near = np.flatnonzero(possible & (their_groups != groups[probe]))
                    if len(near):
                        met_in, rows = set(earlier[probe]), others[near]
                        is_ours = ~is_probe[rows] | (ids[rows] < ids[probe])
                        near = near[
                            is_ours
                            & [met_in.isdisjoint(cells) for cells in earlier[rows]]
                        ]
                    if len(near):
                        nearest = others[
                            near[distances[near].argsort(kind="stable")[:candidates]]
                        ]
                        found.append(
                            np.broadcast_arrays(
                                tile, ids[probe], ids[nearest], len(near) > candidates
                            )
                        )
            if found:
                owners, *columns = map(np.concatenate, zip(*found))
                cell = [batch[name].take(owners) for name in _CELL_KEYS]
                yield pa.record_batch(
                    [*cell, *columns], [*_CELL_KEYS, "probe", "other", "has_more"]
                )

    schema = "band bigint, leader bigint, probe bigint, other bigint, has_more boolean"
    return tiles.mapInArrow(compare, schema)


def _verify(pairs: DataFrame, docs: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs whose shingle sets really are similar, as a written table.

    A hub is the probe of every pair in its cell, so its pairs are salted before each gets a copy of its text.
    Arrow buffers are freed only when their task ends. Writing the pairs straight away keeps a later ``coalesce``
    from running several partitions of texts in one task, where their buffers would pile up outside the heap.
    """

    def verify(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "probe_text"):
            sets = zip(
                similarity.shingle_sets(batch["probe_text"]),
                similarity.shingle_sets(batch["other_text"]),
            )
            yield batch.select(["probe", "other"]).filter(
                pa.array([similarity.holds(*pair) for pair in sets])
            )

    texts = _lookup_texts(
        docs, pairs.select(F.explode(F.array("probe", "other")).alias("doc_id"))
    )
    once = pairs.groupBy(F.least("probe", "other"), F.greatest("probe", "other"))
    ends = once.agg(
        F.min("probe").alias("probe"), F.min_by("other", "probe").alias("other")
    )
    probed = join_lookup(
        ends.select("probe", "other"),
        texts.toDF("probe", "probe_text"),
        ["probe"],
        ["other"],
    )
    both = probed.join(texts.toDF("other", "other_text"), "other")
    return checkpoint_to_storage(both.mapInArrow(verify, "probe bigint, other bigint"))
