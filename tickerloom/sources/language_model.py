"""Caption generation with a hosted language model, rate-limited across Spark tasks."""

import json
import logging
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, sha2, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from tickerloom.sources.versioned import VersionedTable
from tickerloom.workspace import staged

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPTION_PROMPT = (
    "Reword these verified facts as a caption for an investor dashboard. Keep every ticker, figure and "
    "direction as given and add nothing. Answer in plain text, no longer than the facts."
)
RETRYABLE_STATUSES = {408, 429, 500, 502, 503, 504}

ANSWER_SCHEMA = StructType(
    [StructField("facts_sha256", StringType()), StructField("answer", StringType())]
)


@dataclass(frozen=True)
class ChatEndpoint:
    """Chat completions client. Executors read the API key from the environment variable named by ``key_variable``."""

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 30

    def __call__(self, facts: str) -> str:
        messages = [
            {"role": "system", "content": CAPTION_PROMPT},
            {"role": "user", "content": facts},
        ]
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ.get(self.key_variable, '')}"
        body = json.dumps({"model": self.model, "messages": messages}).encode()
        request = urllib.request.Request(self.url, body, headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


@dataclass(frozen=True)
class CaptionWriter:
    """Generates captions by calling ``ask`` from ``connections`` tasks that split the rate limit evenly.

    Responses are committed about every ``requests_per_commit`` requests, which bounds the work repeated on failure.
    """

    ask: Callable[[str], str]
    requests_per_minute: float = 45
    connections: int = 4
    requests_per_commit: int = 500
    attempts: int = 4
    backoff_seconds: float = 2
    sleep: Callable[[float], None] = time.sleep

    def write(self, facts: str) -> str | None:
        """Return the generated caption, or None if retries are exhausted or the HTTP status is not retryable."""
        request_interval = 60 * self.connections / self.requests_per_minute
        for attempt in range(self.attempts):
            self.sleep(request_interval)
            retry_delay = self.backoff_seconds * 2**attempt
            try:
                if caption := (self.ask(facts) or "").strip():
                    return caption
            except urllib.error.HTTPError as error:
                logging.getLogger(__name__).warning(
                    "The language model answered %s.", error.code
                )
                if error.code not in RETRYABLE_STATUSES:
                    return None
                retry_after = error.headers.get("Retry-After", "")
                retry_delay = (
                    float(retry_after) if retry_after.isdecimal() else retry_delay
                )
            except (OSError, HTTPException, ValueError, LookupError) as error:
                logging.getLogger(__name__).warning(
                    "The language model gave no usable answer: %s", error
                )
            self.sleep(retry_delay)
        return None

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Generate a response for each row of ``facts_sha256`` and ``facts``, dropping failed requests."""

        def generate_captions(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(answer=batch["facts"].map(self.write))[
                    ANSWER_SCHEMA.names
                ].dropna()

        return requests_df.repartition(self.connections, "facts_sha256").mapInPandas(
            generate_captions, ANSWER_SCHEMA
        )


def with_answers(
    df: DataFrame, writer: CaptionWriter | None, cache_dir: str
) -> DataFrame:
    """Add an ``answer`` column with the model's response to the ``facts`` text, or null if none is available.

    Responses are cached in ``cache_dir``, keyed by a hash of the facts. Only cache misses are sent to the model.
    """
    cache = VersionedTable(df.sparkSession, cache_dir, ANSWER_SCHEMA)
    keyed = df.withColumn("facts_sha256", sha2("facts", 256))
    if writer:
        misses = (
            keyed.select("facts_sha256", "facts")
            .distinct()
            .join(cache.read(ANSWER_SCHEMA), "facts_sha256", "left_anti")
        )
        if num_commits := -(-misses.count() // writer.requests_per_commit):
            pending = staged(
                misses.withColumn("commit", pmod(xxhash64("facts"), lit(num_commits))),
                "questions",
                "commit",
            )
            for commit_id in range(num_commits):
                cache.append(writer.answer(pending.where(col("commit") == commit_id)))
    return keyed.join(cache.read(ANSWER_SCHEMA), "facts_sha256", "left").select(
        *df.columns, "answer"
    )


def get_configured_writer(spark: SparkSession) -> CaptionWriter | None:
    """Build a writer from the ``spark.tickerloom.captions.*`` config, or return None if no URL is set."""

    def get_conf(name: str) -> str | None:
        return spark.conf.get(f"spark.tickerloom.captions.{name}", None)

    if not get_conf("url"):
        return None
    endpoint = ChatEndpoint(get_conf("url"), get_conf("model"), get_conf("keyVariable"))
    return CaptionWriter(
        endpoint,
        requests_per_minute=float(
            get_conf("requestsPerMinute") or CaptionWriter.requests_per_minute
        ),
        connections=int(get_conf("connections") or CaptionWriter.connections),
    )
