"""Mix sources according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output shard
samples its number of slots per source from a multinomial distribution. A source's n-th slot maps to the
n-th block of a per-epoch permutation, and a join on the block index looks up the documents.
Permutations are computed on the fly rather than stored, and text is only shuffled when an output needs it.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pacemark.llm.rows import row_key, distinct_keyed_rows
from pacemark.llm.workers import concat_ranges, map_batches, splitmix64_hash
from pacemark.operators.skew import get_shuffle_partitions
from pacemark.sources.files import stash

Weights = Mapping[str | None, float]

# Per-source statistics are collected to the driver and broadcast, so the number of sources is capped.
MAX_SOURCES = 100_000

_WORD = r"[^\x20\x09-\x0D]+"
_SPACE = r"[\x20\x09-\x0D]*"
_BUCKETS_PER_PARTITION = 4
_SHARDS_PER_TASK = 16
_FEISTEL_ROUNDS = 6


class Mixture:
    """A mixture of ``docs`` with ``scale`` times their word count, allocated across sources by ``weights``.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sorted sources (null
    last). Sources without a weight are not sampled. Each source is capped at ``max_epochs`` epochs, and any shortfall
    is redistributed to the others. Targets are met to the nearest word, so a block can be shorter than
    ``block_words`` at the end of an epoch or of a target. Each shard has about ``shard_blocks`` slots.

    Words are delimited by ASCII whitespace; null or blank texts have no words and are never sampled. Null is a valid
    source and id. Duplicate rows count as separate documents. Empty input produces an empty mixture. The result is
    deterministic for the same rows and ``seed``, regardless of row order or partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights | Callable[[list[str | None]], Weights],
        scale: float = 1.0,
        max_epochs: float = 2.0,
        block_words: int = 1024,
        shard_blocks: int = 4096,
        seed: int = 0,
    ):
        if min(block_words, shard_blocks) < 1 or min(scale, max_epochs, seed) < 0:
            raise ValueError(
                "block_words and shard_blocks must be positive; scale, max_epochs and seed not negative"
            )
        self._docs = docs
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._seed = seed
        self._spark = docs.sparkSession
        word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("bigint")
        sort_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1)
        self._sized = stash(
            docs.select(
                row_key(),
                col("source").cast("string"),
                word_count.alias("size"),
                sort_hash.alias("place"),
            )
        )

        totals = (
            self._sized.groupBy("source")
            .agg(F.sum("size"), count("*"))
            .limit(MAX_SOURCES + 1)
            .collect()
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"can't weigh more than {MAX_SOURCES} sources; group them first"
            )
        totals.sort(key=lambda row: (row.source is None, row.source))
        self.sources, self.sizes, self._rows = (
            [row[field] for row in totals] for field in range(3)
        )
        weights = weights(self.sources) if callable(weights) else weights
        self.targets = allocate_capped_shares(
            Fraction(scale) * sum(self.sizes),
            [weights.get(source, 0) for source in self.sources],
            [Fraction(max_epochs) * size for size in self.sizes],
        )

    def spans(self) -> DataFrame:
        """Return the document spans in each ``slot`` of each ``shard``, as ``length`` words at word ``offset``.

        A span begins at word ``start`` of document ``doc_id`` from ``source``, sampled in the given ``epoch``.
        """
        spans = self._spans("inner").join(
            self._per_source(source=pa.array(self.sources, pa.string())), "source_no"
        )
        return spans.select(
            "shard",
            "slot",
            "offset",
            "source",
            "epoch",
            "key.doc_id",
            "start",
            "length",
        )

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, words ``taken``, and its source's ``source_size`` and ``target``."""
        spans_by_doc = self._spans("left").groupBy(
            "source_no", "first", "key.doc_id", "size"
        )
        blank_docs = self._layout.filter("size = 0").selectExpr(
            "source_no", "first", "key.doc_id", "size", "0L AS taken"
        )
        source_stats = self._per_source(
            source_size=pa.array(self.sizes, pa.int64()),
            target=pa.array(self.targets, pa.float64()),
        )
        return (
            spans_by_doc.agg(expr("nvl(sum(length), 0) AS taken"))
            .unionByName(blank_docs)
            .join(source_stats, "source_no")
            .select("doc_id", "size", "source_size", "target", "taken")
        )

    def documents(self) -> DataFrame:
        """Return one row per document and epoch, with the input's columns and only the sampled words as text."""
        sampled_docs = self._reads("start", "length").withColumn(
            "whole", expr("taken = size")
        )
        sampled_text = when(col("whole"), col("row.text")).otherwise(
            array_join(_extract_span_texts(), "")
        )
        return sampled_docs.select(
            col("row").withField("text", sampled_text).alias("row")
        ).select("row.*")

    def blocks(self) -> DataFrame:
        """Return the ``text`` of each ``slot`` of each ``shard``, with documents separated by newlines."""
        sampled_docs = self._reads("start", "length", "shard", "slot", "offset")
        span_texts = sampled_docs.select(
            inline(arrays_zip("spans", _extract_span_texts().alias("text")))
        ).select("spans.*", "text")
        sorted_texts = sort_array(collect_list(struct("offset", "text")))["text"]
        return span_texts.groupBy("shard", "slot").agg(
            array_join(sorted_texts, "\n").alias("text")
        )

    def _reads(self, *fields: str) -> DataFrame:
        """Return the input ``row`` and the given fields of its ``spans`` for each document and epoch."""
        spans = sort_array(collect_list(struct(*fields))).alias("spans")
        doc_spans = (
            self._spans("inner")
            .groupBy("key", "first", "size", "epoch")
            .agg(spans, F.sum("length").alias("taken"))
        )
        return distinct_keyed_rows(self._docs).join(doc_spans, "key")

    def _spans(self, how: str) -> DataFrame:
        """Intersect documents with sampled blocks. A ``left`` join keeps unsampled documents, with a null length."""
        block_words = self._block_words
        doc_blocks = self._layout.filter("size > 0").selectExpr(
            "*",
            f"explode(sequence(first DIV {block_words}, (first + size - 1) DIV {block_words})) AS block",
        )
        overlaps = doc_blocks.join(
            self._slots.hint("merge"), ["source_no", "block"], how
        ).selectExpr(
            "*",
            f"greatest(first - block * {block_words}, 0) AS offset",
            f"greatest(block * {block_words} - first, 0) AS start",
            f"IF(stop > first, least(stop, first + size) - greatest(first, block * {block_words}), NULL) AS length",
        )
        return overlaps if how == "left" else overlaps.filter("length IS NOT NULL")

    @cached_property
    def _layout(self) -> DataFrame:
        """Each row with its starting word offset within its source, as ``first``.

        The prefix sum runs over range buckets of ``place``, allocated to sources in proportion to their row counts.
        """
        rows_per_bucket = 1 + sum(self._rows) // (
            get_shuffle_partitions(self._spark) * _BUCKETS_PER_PARTITION
        )
        bucket_widths = [
            (2**63 - 1) // (1 + row_count // rows_per_bucket)
            for row_count in self._rows
        ]
        sources = self._per_source(
            name=pa.array(self.sources, pa.string()),
            width=pa.array(bucket_widths, pa.int64()),
        )
        bucketed = self._sized.join(sources, expr("source <=> name")).selectExpr(
            "*", "place DIV width AS bucket"
        )
        # Safe to collect: there are at most two buckets per source plus a few per shuffle partition.
        buckets = (
            bucketed.groupBy("source_no", "bucket")
            .agg(F.sum("size").alias("words"))
            .toArrow()
        )
        buckets = buckets.sort_by([("source_no", "ascending"), ("bucket", "ascending")])
        source_no = buckets["source_no"].to_numpy()
        word_counts = buckets["words"].to_numpy()
        global_offsets = np.cumsum(word_counts) - word_counts
        source_offsets = (
            global_offsets - global_offsets[np.searchsorted(source_no, source_no)]
        )
        bucket_offsets = self._spark.createDataFrame(
            buckets.drop_columns("words").append_column("base", [source_offsets])
        )
        window_spec = "OVER (PARTITION BY source_no, bucket ORDER BY place, key ROWS UNBOUNDED PRECEDING)"
        joined = bucketed.join(broadcast(bucket_offsets), ["source_no", "bucket"])
        return stash(
            joined.selectExpr(
                "key",
                "source_no",
                "size",
                f"base + sum(size) {window_spec} - size AS first",
            )
        )

    @cached_property
    def _slots(self) -> DataFrame:
        """The block assigned to each slot, with its exclusive end offset within the source as ``stop``."""
        sizes = np.maximum(np.array(self.sizes, np.int64), 1)
        quotas = np.array([round(target) for target in self.targets], np.int64)
        draws = quotas // sizes * -(-sizes // self._block_words) + -(
            -(quotas % sizes) // self._block_words
        )
        shards = -(-int(draws.sum()) // self._shard_blocks)
        fill_slots = partial(
            _fill_slots, sizes, quotas, draws, shards, self._block_words, self._seed
        )
        num_partitions = min(
            1 + shards // _SHARDS_PER_TASK, get_shuffle_partitions(self._spark)
        )
        schema = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, stop bigint"
        return map_batches(
            self._spark.range(0, shards, _SHARDS_PER_TASK, num_partitions),
            fill_slots,
            schema,
        )

    def _per_source(self, **columns: pa.Array) -> DataFrame:
        """Build a broadcast lookup table with one row per source (at most ``MAX_SOURCES``)."""
        source_indices = pa.array(range(len(self.sources)), pa.int64())
        return broadcast(
            self._spark.createDataFrame(
                pa.table({"source_no": source_indices, **columns})
            )
        )


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[Fraction]
) -> list[float]:
    """Split ``total`` by weight, redistributing any excess over a cap among the remaining shares."""
    if min(weights, default=0) < 0:
        raise ValueError("weights must not be negative")
    weights = [Fraction(weight) for weight in weights]
    shares = [0.0] * len(weights)
    remaining_weight = sum(weights)
    for index in sorted(
        np.flatnonzero(weights), key=lambda index: caps[index] / weights[index]
    ):
        share = min(caps[index], total * weights[index] / remaining_weight)
        shares[index], total, remaining_weight = (
            float(share),
            total - share,
            remaining_weight - weights[index],
        )
    return shares


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by its unsigned key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    indices = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (np.uint64(1) << half_width) - 1
        left = indices[pending] >> half_width
        right = indices[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64_hash(key + 1)
            left, right = right, left ^ splitmix64_hash(right ^ key) & mask
        indices[pending] = left << half_width | right
        pending = pending[indices[pending] >= sizes[pending]]
    return indices.astype(np.int64)


def _fill_slots(
    sizes: np.ndarray,
    quotas: np.ndarray,
    draws: np.ndarray,
    shards: int,
    block_words: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_shards = (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    )
    for first_shard in first_shards:
        for shard, source, draw_index in _draw_shards(draws, shards, first_shard, seed):
            size = sizes[source]
            epoch, position = np.divmod(draw_index, -(-size // block_words))
            # A partial final block always stays last, so ``position`` determines the words consumed in this epoch.
            block = position.copy()
            is_full = position < size // block_words
            keys = splitmix64_hash(
                splitmix64_hash(source.astype(np.uint64) + 1) + seed
            ) + epoch.astype(np.uint64)
            block[is_full] = permute(
                position[is_full], size[is_full] // block_words, keys[is_full]
            )
            remaining_words = (
                np.minimum(quotas[source] - epoch * size, size) - position * block_words
            )
            stop = block * block_words + np.minimum(remaining_words, block_words)
            columns = [
                np.full(len(source), shard),
                np.arange(len(source)),
                source,
                epoch,
                block,
                stop,
            ]
            yield pa.record_batch(
                columns, ["shard", "slot", "source_no", "epoch", "block", "stop"]
            )


def _draw_shards(
    draws: np.ndarray, shards: int, first_shard: int, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard of one task, with every slot's source and its index into that source's ``draws``.

    The task is assigned a fixed range of each source's draws. A shard's counts are sampled from a multinomial
    proportional to the remaining draws, so sampling noise never changes a source's total.
    """
    end_shard = min(first_shard + _SHARDS_PER_TASK, shards)
    next_draw, end_draw = (
        np.array([int(total) * shard // shards for total in draws])
        for shard in (first_shard, end_shard)
    )
    rng = np.random.default_rng([seed, first_shard])
    for shard in range(first_shard, end_shard):
        counts = np.zeros_like(next_draw)
        num_slots = (end_draw - next_draw).sum() // (end_shard - shard)
        while counts.sum() < num_slots:
            remaining = end_draw - next_draw - counts
            counts += np.minimum(
                rng.multinomial(num_slots - counts.sum(), remaining / remaining.sum()),
                remaining,
            )
        order = rng.permutation(num_slots)
        yield shard, np.repeat(np.arange(len(draws)), counts)[order], concat_ranges(
            next_draw, counts
        )[order]
        next_draw = next_draw + counts


def _extract_span_texts() -> Column:
    """Extract the text of each of a row's ``spans``, preserving the whitespace after each word."""

    def slice_spans(words: Column) -> Column:
        return transform(
            "spans",
            lambda span: array_join(
                F.slice(words, span["start"] + 1, span["length"]), ""
            ),
        )

    # Bind the word array to a lambda argument so that the regex runs once per row rather than once per span.
    return transform(
        array(regexp_extract_all("row.text", lit(_WORD + _SPACE), 0)), slice_spans
    )[0]
