"""An Arrow batch wrapper for a ``tokenizers`` tokenizer, and a helper to broadcast it to executors."""

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickerloom.llm.broadcasting import broadcast
from tickerloom.llm.text_arrays import to_list_array

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_IDS_TYPE = pa.list_(pa.int32())

_CACHE_BYTES = 24 << 20
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
_LETTERS = "".join(filter(_PLAIN_WORD.match, map(chr, range(256))))
_PROBE_TEXT = f"  It's 12  o'clock,\tor\r\nso. CamelCase?!... {_LETTERS};: "


class BatchTokenizer:
    """Produces the same token IDs as ``Tokenizer.encode`` without special tokens, truncation or padding.

    If the tokenizer discards whitespace and uses an end-of-word suffix, a text's IDs are the concatenation of its
    words' IDs. Each distinct word is then encoded once and cached, up to a fixed memory limit per worker. A probe
    text detects whether the tokenizer supports this; otherwise, texts are encoded whole.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], TOKEN_IDS_TYPE)
        self._tokens = pa.array(
            map(
                self._tokenizer.id_to_token,
                range(max(self._tokenizer.get_vocab().values()) + 1),
            )
        )
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        encoded_letters = (
            "".join(self._tokenizer.encode(letter, add_special_tokens=False).tokens)
            for letter in _LETTERS
        )
        self._spelling = {
            ord(letter): symbols.removesuffix(word_suffix)
            for letter, symbols in zip(_LETTERS, encoded_letters)
        }
        per_word_ids = (
            self._encode_words(pa.array(_PROBE_TEXT.split())).flatten().to_pylist()
        )
        self._by_word = bool(word_suffix) and per_word_ids == self._encode_one(
            _PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        texts = texts.cast(pa.string())
        if not self._by_word:
            return pa.array(map(self._encode_one, texts.to_pylist()), TOKEN_IDS_TYPE)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs, keeping special tokens and skipping out-of-vocabulary IDs."""
        flat_ids = ids.flatten().to_numpy()
        in_range = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        if (
            self._tokenizer.decoder is None
            and not self._tokens.null_count
            and in_range.all()
        ):
            return pc.binary_join(
                to_list_array(
                    self._tokens.take(flat_ids), ids.value_lengths().to_numpy()
                ),
                " ",
            )
        rows = ([token_id for token_id in row.as_py() if token_id >= 0] for row in ids)
        return pa.array(
            (self._tokenizer.decode(row, skip_special_tokens=False) for row in rows),
            pa.string(),
        )

    def _encode_one(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of ``words``, encoding any cache misses. The words must be distinct."""
        word_indices = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_words(uncached_words)])
        if self._known_words.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word, with a fast path for Latin letters and optional trailing punctuation.

        The fast path calls the model directly because normalization dominates encoding time.
        """
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if match := _PLAIN_WORD.fullmatch(word):
                return [
                    token.id
                    for part in match.groups()
                    for token in tokenize(part.translate(self._spelling))
                ]
            return self._encode_one(word)

        return pa.array(map(encode_word, words.to_pylist()), TOKEN_IDS_TYPE)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and broadcast a tokenizer. Defaults to the end-of-word BPE tokenizer in ``TOKENIZER_DIR``."""
    return broadcast(
        spark,
        BatchTokenizer(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ),
    )
