import random
import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import to_multiset, split_words
from tickerloom.llm.components import connected_components
from tickerloom.llm.numbering import with_rank
from tickerloom.llm.staging import scratch_tables, staged
from tickerloom.llm.text_arrays import word_hashes
from tickerloom.llm.tokenizer import broadcast_tokenizer


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé\x00\x1c\x85 \t\x0b\n", max_size=40), min_size=1, max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, n_words = word_hashes(pa.array(["skipped", *texts])[1:])

    words = [word for text in texts for word in split_words(text)]
    assert n_words.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.tolist()))
        == len(set(zip(words, hashes.tolist())))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "a" * n for n in range(1, 42)
    ]

    assert len(set(word_hashes(pa.array(words))[0].tolist())) == len(words)


def test_ranks_are_contiguous_across_range_partitions_for_hot_and_null_keys(spark):
    df = staged(
        spark.range(3000).selectExpr(
            "nullif(least(id % 7, 2), 1) AS group", "id % 5 AS place"
        ),
        "rows",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = with_rank(df, "rank", col("group"), ["place"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    assert to_multiset(row[:2] for row in ranked) == to_multiset(df)
    for group in (0, None, 2):
        ranks, sort_keys = zip(
            *sorted(
                (row["rank"], row["place"]) for row in ranked if row["group"] == group
            )
        )
        assert list(ranks) == list(range(len(ranks))) and list(sort_keys) == sorted(
            sort_keys
        )


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(1000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1990, 2010)),
        (3000, 3000),
    ]

    labels = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )

    assert labels == dict.fromkeys(
        set(chain) - {min(chain)}, min(chain)
    ) | dict.fromkeys(range(1991, 2010), 1990)


def test_scratch_tables_are_deleted_on_exit_and_staged_tables_remain(spark):
    with scratch_tables(spark) as stage:
        scratch = stage(spark.range(3), "numbers")
        files = scratch.inputFiles()
        result = staged(scratch, "result")

    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert result.count() == 3


def test_broadcast_tokenizer_works_without_tickerloom_installed(spark, tokenizer):
    broadcast = broadcast_tokenizer(spark)
    worker_script = (
        "import pickle, sys, pyarrow; sys.modules['tickerloom'] = None;"
        "print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(['two words']))[0].as_py())"
    )

    stdout = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=Path(broadcast._path).read_bytes()
    )

    assert stdout.decode().strip() == str(tokenizer.encode("two words").ids)
