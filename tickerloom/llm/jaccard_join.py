"""Near-duplicate detection using an exact Jaccard similarity join of word n-gram sets on prefix trees.

1. Documents with identical shingle sets are collapsed into one equivalence class.
2. A prefilter prunes classes with too many unique shingles to reach the similarity threshold.
3. The remaining sets are sorted in one global token order, rarest shingle first. Two similar sets then share a
   token in their short prefixes, and boilerplate sorts too late to appear there.
4. Each prefix token picks a leader among the sets containing it. Sets that share a leader form a neighbourhood.
5. Neighbourhoods are partitioned into tiles of bounded size, and each tile is joined using a trie.

In the first pass, the tiles of a large neighbourhood overlap only in its leader, which connects a large cluster of
near duplicates in linear time. Sets still outside its largest component are then joined against all of its blocks,
so no edge between different components is missed. Shingles are compared by their 64-bit hashes.

Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a shingle forms one
shingle. A null text or one without words has no shingles and forms a singleton group. Null ids sort last.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.components import connected_components, relabel_nodes
from tickerloom.llm.documents import WHITE_SPACE, doc_id, row_key, text, row_struct
from tickerloom.llm.set_trie import OrderedSet, SetTrie
from tickerloom.llm.staging import Stage, scratch_tables, staged
from tickerloom.llm.text_arrays import (
    to_list_array,
    extend_hashes,
    lengths_to_offsets,
    text_batches,
    word_hashes,
)

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80
SETS_PER_BLOCK = 200

# When sizing blocks, a set has a weight of 1 plus its token count divided by this value.
_TOKENS_PER_SET = 1000
# The prefilter's sample fraction is the fraction of a set's shingles that a match may lack, plus this margin.
_PREFILTER_MARGIN = 0.1
# The two shuffles with a row per shingle are split into this many sequential passes to reduce peak disk usage.
_SHINGLE_PARTITIONS = 2
# Size in 64-bit words of the Bloom filter that is broadcast to keep non-candidate texts out of the shuffle.
_FILTER_WORDS = 1 << 21


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each document's ``doc_id, n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are linked if their sets have a Jaccard similarity of at least ``percent`` / 100. A task holds two
    blocks of about ``block_sets`` sets at a time; the block size does not affect the result.
    """
    components = _assign_components(docs, shingle_words, percent, block_sets)
    return components.select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep one row per group, the one with the smallest id, with all columns. Texts without words are all kept."""
    representatives = (
        _assign_components(docs, shingle_words, percent, block_sets)
        .filter((col("size") > 0) & (col("number") == col("first.number")))
        .select(struct("doc_id", "row_key").alias("identity"))
    )
    deduplicated = (
        docs.select(row_struct(), struct(doc_id(), row_key()).alias("identity"))
        .withColumn(
            "repeat",
            row_number().over(Window.partitionBy("identity").orderBy("identity")),
        )
        .filter(col("repeat") == 1)
        .join(representatives, "identity", "left_semi")
    )
    return deduplicated.select("row.*").union(
        docs.filter(~text().rlike(f"[^{WHITE_SPACE}]"))
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, percent: int, block_sets: int
) -> DataFrame:
    """Return each document's profile, with its component's representative document in ``first``."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
        )
    with scratch_tables(docs.sparkSession) as stage:
        join = _SimilarityJoin(
            docs.select(doc_id(), row_key(), text()),
            shingle_words,
            percent,
            block_sets,
            stage,
        )
        return staged(join.groups(), "near-duplicates")


@dataclass(frozen=True)
class _SimilarityJoin:
    texts: DataFrame
    shingle_words: int
    percent: int
    block_sets: int
    stage: Stage

    def groups(self) -> DataFrame:
        sort_key = struct(
            col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "number"
        )
        with scratch_tables(self.texts.sparkSession) as temp_stage:
            sampled = temp_stage(self._profiles(), "sampled")
            profiles = self.stage(sampled.drop("sample"), "profiles")
            classes = (
                profiles.filter(col("size") > 0)
                .groupBy("digest", "size")
                .agg(F.min(sort_key).alias("first"))
            )
            classes = self.stage(
                classes.select("*", "first.row_key", "first.number"), "classes"
            )
            candidates = self._screen(sampled, classes)
        sets = self._ordered_sets(candidates)

        labelled = classes.select("digest", "first", _set_id().alias("group"))
        for labels in self._connect(sets, self._neighbourhoods(sets)):
            labelled = relabel_nodes(labelled, "group", labels)
        labelled = self.stage(labelled, "labelled")
        representatives = self.stage(
            labelled.groupBy("group").agg(F.min("first").alias("first")), "firsts"
        )
        representative_by_digest = labelled.drop("first").join(representatives, "group")
        return profiles.join(representative_by_digest, "digest", "left").select(
            "doc_id",
            "row_key",
            "number",
            "size",
            coalesce("first", sort_key).alias("first"),
        )

    def _profiles(self) -> DataFrame:
        """Compute each document's shingle set size, digest and prefilter sample, and assign it a unique number."""
        profile = partial(
            _profile_documents,
            words=self.shingle_words,
            share=1 - self.percent / 100 + _PREFILTER_MARGIN,
        )
        schema = (
            "doc_id long, row_key long, size long, digest binary, sample array<long>"
        )
        return self.texts.mapInArrow(profile, schema).withColumn(
            "number", monotonically_increasing_id()
        )

    def _screen(self, sampled: DataFrame, classes: DataFrame) -> DataFrame:
        """Return the candidate classes that may have a near duplicate.

        All sets sample the same hash range, so a sampled shingle that occurs once is in no other set.
        These unique shingles alone prune most classes, with no false negatives.
        """

        def count_unique_shingles(partition: int) -> DataFrame:
            return (
                sampled.select("number", _shingles_in_partition("sample", partition))
                .join(classes, "number", "left_semi")
                .select("number", explode("sample").alias("shingle"))
                .groupBy("shingle")
                .agg(F.count("*").alias("holders"), F.min("number").alias("number"))
                .filter(col("holders") == 1)
                .groupBy("number")
                .count()
            )

        unique_counts = (
            self._in_parts(count_unique_shingles)
            .groupBy("number")
            .agg(F.sum("count").alias("unshared"))
        )
        max_overlap = col("size") - coalesce("unshared", lit(0))
        candidates = classes.join(unique_counts, "number", "left").filter(
            100 * max_overlap >= self.percent * col("size")
        )
        return self.stage(candidates.select("number", "row_key", "digest"), "screened")

    def _ordered_sets(self, candidates: DataFrame) -> DataFrame:
        """Return ``set_id, size, tokens``. Tokens are shared shingles whose top byte increases with frequency."""
        build_sets = partial(_full_shingle_sets, words=self.shingle_words)
        candidate_texts = _prefilter_by_row_key(self.texts, candidates).join(
            candidates, "row_key"
        )
        sets = candidate_texts.mapInArrow(
            build_sets, "number long, shingles array<long>"
        )
        sets = self.stage(sets.dropDuplicates(["number"]), "sets")

        def build_shared_tokens(partition: int) -> DataFrame:
            shingles = explode(_shingles_in_partition("shingles", partition)).alias(
                "shingle"
            )
            postings = sets.select(
                "number", F.size("shingles").cast("long").alias("size"), shingles
            )
            shared = postings.groupBy("shingle").count().filter(col("count") > 1)
            shared = self.stage(
                shared.select("shingle", ceil(3 * log2("count")).alias("commonness")),
                "shared",
            )
            token = shiftleft("commonness", 56) + shiftrightunsigned("shingle", 8)
            return (
                postings.join(shared, "shingle")
                .groupBy("number", "size")
                .agg(collect_list(token).alias("tokens"))
            )

        tokens = sort_array(flatten(collect_list("tokens"))).alias("tokens")
        ordered = (
            self._in_parts(build_shared_tokens).groupBy(_set_id(), "size").agg(tokens)
        )
        return self.stage(
            ordered.filter(F.size("tokens") >= self.percent * col("size") / 100),
            "ordered",
        )

    def _in_parts(self, step: Callable[[int], DataFrame]) -> DataFrame:
        """Run ``step`` on each shingle partition sequentially and union the results."""
        return reduce(
            DataFrame.union,
            [
                self.stage(step(partition), "part")
                for partition in range(_SHINGLE_PARTITIONS)
            ],
        )

    def _neighbourhoods(self, sets: DataFrame) -> DataFrame:
        """Return ``leader, set_id, weight`` such that any two similar sets share a leader.

        Their first common token is in the prefix of both sets, and in the short prefix of the smaller one.
        """
        size, n_tokens = col("size"), F.size("tokens")
        prefix_len = n_tokens - ceil(self.percent * size / 100) + 1
        short_prefix_len = (
            n_tokens - ceil(2 * self.percent * size / (100 + self.percent)) + 1
        )
        postings = sets.select(
            "set_id",
            (1 + n_tokens / _TOKENS_PER_SET).alias("weight"),
            (n_tokens / size).alias("typicality"),
            short_prefix_len.alias("short_prefix"),
            F.slice("tokens", 1, prefix_len.cast("int")).alias("prefix"),
        ).select(
            "set_id",
            "weight",
            "typicality",
            "short_prefix",
            posexplode("prefix").alias("place", "token"),
        )
        leaders = (
            postings.groupBy("token")
            .agg(
                F.max(struct("typicality", "set_id"))["set_id"].alias("leader"),
                (
                    (F.count("*") > 1) & bool_or(col("place") < col("short_prefix"))
                ).alias("joins"),
            )
            .filter("joins")
        )
        members = postings.join(self.stage(leaders, "leaders"), "token").select(
            "leader", "set_id", "weight"
        )
        return self.stage(members.distinct(), "members")

    def _connect(self, sets: DataFrame, members: DataFrame) -> Iterator[DataFrame]:
        """Yield component labels from within-block joins, then a relabelling from cross-block joins if needed."""
        block_counts = self.stage(
            members.groupBy("leader").agg(
                self._blocks(F.sum("weight")).alias("blocks")
            ),
            "sizes",
        )
        members = members.withColumn("group", col("set_id"))
        all_blocks = sequence(lit(0), col("blocks") - 1)
        own_block = array(_block_id(col("blocks")))
        tiles = when(col("set_id") == col("leader"), all_blocks).otherwise(own_block)
        labels = self._join_tiles(
            sets,
            members.join(block_counts, "leader").withColumn("tile", explode(tiles)),
        )
        yield labels

        multi_block = block_counts.filter(col("blocks") > 1)
        if not multi_block.isEmpty():
            members = self.stage(
                relabel_nodes(
                    members.join(multi_block, "leader", "left_semi"), "group", labels
                ),
                "crowded",
            )
            yield self._join_tiles(sets, self._tiles_across_blocks(members))

    def _tiles_across_blocks(self, members: DataFrame) -> DataFrame:
        """Assign tiles so that any two members share one, unless both are in their neighbourhood's largest component."""
        largest = F.max(struct("weight", "group"))
        layout = (
            members.groupBy("leader", "group")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("leader")
            .agg(
                F.count("*").alias("groups"),
                largest["group"].alias("main_group"),
                self._blocks(largest["weight"]).alias("inner"),
                self._blocks(F.sum("weight") - largest["weight"]).alias("outer"),
            )
            .filter(col("groups") > 1)
        )
        n_inner = col("inner")
        n_outer = col("outer")
        is_inner = col("group") == col("main_group")
        block = when(is_inner, n_outer + _block_id(n_inner)).otherwise(
            _block_id(n_outer)
        )
        paired_blocks = sequence(
            lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
        )
        return (
            members.join(self.stage(layout, "layout"), "leader")
            .withColumn("partner", explode(paired_blocks))
            .withColumn(
                "tile",
                least(block, "partner") * (n_outer + n_inner)
                + greatest(block, "partner"),
            )
        )

    def _join_tiles(self, sets: DataFrame, assignments: DataFrame) -> DataFrame:
        percent = self.percent

        def join(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, percent)

        tiles = (
            assignments.join(sets, "set_id")
            .select("leader", "tile", "group", "size", "tokens")
            .groupBy("leader", "tile")
        )
        return connected_components(
            tiles.applyInArrow(join, "a long, b long"), self.stage
        )

    def _blocks(self, weight: Column) -> Column:
        return ceil(weight / self.block_sets)


def _shingles_in_partition(col_name: str, partition: int) -> Column:
    return F.filter(
        col_name, lambda shingle: pmod(shingle, lit(_SHINGLE_PARTITIONS)) == partition
    ).alias(col_name)


def _set_id() -> Column:
    """Hash ``number`` one-to-one. It compresses well in per-shingle rows, but connected components needs random order."""
    return xxhash64("number").alias("set_id")


def _prefilter_by_row_key(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter texts with a Bloom filter of the candidate row keys. False positives increase as the filter fills."""
    word_index = pmod("row_key", lit(_FILTER_WORDS))
    mask = expr("shiftleft(1L, int(row_key >> 32)) | shiftleft(1L, int(row_key >> 48))")
    bloom_filter = candidates.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (mask.bitwiseAND(col("bits")) == mask)
    return texts.join(broadcast(bloom_filter), might_contain, "left_semi")


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "set_id"), n_blocks)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, n_words = word_hashes(texts)
    ngram_hashes = [hashes]
    for offset in range(1, words):
        ngram_hashes.append(extend_hashes(ngram_hashes[-1][:-1], hashes[offset:]))
    sets = []
    for start, count in zip(lengths_to_offsets(n_words).tolist(), n_words.tolist()):
        length = max(1, min(count, words))
        shingles = np.sort(
            ngram_hashes[length - 1][start : start + count - length + 1].view(np.int64)
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def _hash_shingle_set(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def _profile_documents(
    batches: Iterator[pa.RecordBatch], words: int, share: float
) -> Iterator[pa.RecordBatch]:
    max_sampled_hash = min(int((2 * share - 1) * 2**63), 2**63 - 1)
    for batch in text_batches(batches):
        sets = shingle_sets(batch["text"], words)
        samples = [
            shingles[: shingles.searchsorted(max_sampled_hash, "right")]
            for shingles in sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "size": [len(shingles) for shingles in sets],
                "digest": [_hash_shingle_set(shingles) for shingles in sets],
                "sample": to_list_array(
                    np.concatenate(samples), [len(sample) for sample in samples]
                ),
            }
        )


def _full_shingle_sets(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shingle sets that match their expected digest. Mismatches come from row key collisions."""
    for batch in text_batches(batches):
        sets = shingle_sets(batch["text"], words)
        matches = [
            _hash_shingle_set(shingles) == digest
            for shingles, digest in zip(sets, batch["digest"].to_pylist())
        ]
        shingle_lists = to_list_array(
            np.concatenate(sets), [len(shingles) for shingles in sets]
        )
        yield pa.record_batch(
            {"number": batch["number"], "shingles": shingle_lists}
        ).filter(matches)


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return edges spanning the tile's components. Sets with high shared-token ratios go first, as most link to them."""
    tokens = tile["tokens"].combine_chunks()
    vocabulary, ranks = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
    ranks_by_set = np.split(
        ranks, lengths_to_offsets(tokens.value_lengths().to_numpy())[1:-1]
    )
    sets = map(
        OrderedSet, tile["group"].to_pylist(), tile["size"].to_pylist(), ranks_by_set
    )
    trie = SetTrie(len(vocabulary), percent)
    for member in sorted(sets, key=lambda member: member.size / len(member.tokens)):
        trie.add(member)
    return pa.table(list(np.array(trie.links(), np.int64).reshape(-1, 2).T), ["a", "b"])
