"""Tokenize texts using a Hugging Face `tokenizers` definition file."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidysheets.llm.texts import (
    lengths_to_offsets,
    pack_binary_array,
    iter_batch_slices,
    unpack_binary_array,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Arrow's hash table quadruples at about a million entries, so keep cached words plus a batch's new words below that.
WORD_CACHE_SIZE = 850_000
REMEMBERED_BYTES = 48 * 2**20
TEXT_BYTES_PER_BATCH = 10 * 2**20
WORDS_PER_CALL = 4_000

# UTF-8 lead bytes of all non-ASCII whitespace: 0xC2 for two-byte sequences, 0xE1 to 0xE3 for three-byte sequences.
SPACE_LEAD_OF_TWO = 0xC2
SPACE_LEADS_OF_THREE = (0xE1, 0xE3)


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise `default_name` under the directory in the `TOKENIZER_DIR` env variable."""
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR.")
    return Path(os.environ["TOKENIZER_DIR"]) / default_name


class BroadcastEncoder:
    """Broadcasts a tokenizer definition once. Each worker process builds one `Encoder` and reuses it across tasks."""

    def __init__(self, spark: SparkSession, path: str | None):
        definition = resolve_tokenizer_path(path, DEFAULT_TOKENIZER).read_text(
            encoding="utf-8"
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the token count per text."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        encoded = [
            state["encoder"].encode(texts[rows])
            for rows in iter_batch_slices(texts, TEXT_BYTES_PER_BATCH)
        ]
        ids, lengths = map(np.concatenate, zip(*encoded))
        return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


class Encoder:
    """Produces the same ids as `Tokenizer.encode` without added special tokens, truncation or padding.

    Plain byte-level BPE never merges across word boundaries. For such tokenizers, texts are split into words and only
    cache misses are passed to the library, which makes encoding several times faster.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _is_plain_byte_level_bpe(json.loads(definition))
        self.known_words = self.known_ids = pa.array([], pa.binary())
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.token_bytes[token_id] = len(token)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self.by_word:
            ids_per_text = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids_per_text), np.array(
                [len(ids) for ids in ids_per_text]
            )
        content, text_offsets = unpack_binary_array(texts)
        is_boundary = _find_word_boundaries(content)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        # Prepend the cached words so that they keep their dictionary indices and new words get the following ones.
        n_cached = len(self.known_words)
        words = pa.concat_arrays(
            [self.known_words, pack_binary_array(content, word_offsets)]
        ).dictionary_encode()
        new_words = words.dictionary[n_cached:]
        new_ids = (
            self._word_ids(new_words.slice(i, WORDS_PER_CALL))
            for i in range(0, len(new_words), WORDS_PER_CALL)
        )
        self.known_words, self.known_ids = words.dictionary, pa.concat_arrays(
            [self.known_ids, *new_ids]
        )
        ids, id_offsets = unpack_binary_array(
            self.known_ids.take(words.indices[n_cached:]), np.uint32
        )
        self._forget_newest()
        return ids, np.diff(id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _forget_newest(self) -> None:
        """Shrink the cache to its limits by evicting the newest entries, since frequent words tend to appear early."""
        words, ids = self.known_words, self.known_ids
        while (
            len(words) > WORD_CACHE_SIZE or words.nbytes + ids.nbytes > REMEMBERED_BYTES
        ):
            words = words[: len(words) * 7 // 8]
            ids = ids[: len(ids) * 7 // 8]
        self.known_words, self.known_ids = words, ids

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word.

        Adjacent words are concatenated before tokenizing wherever that preserves the word boundary. The resulting ids
        are mapped back to words by byte length.
        """
        content, offsets = unpack_binary_array(words)
        strings = pack_binary_array(
            content, offsets[~_find_word_boundaries(content)[offsets]]
        ).cast(pa.string())
        ids = self._ids(strings.to_pylist())
        return pack_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return np.array(
            self.tokenizer.encode_batch_fast([text], **options)[0].ids, np.uint32
        )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for byte-level BPE with the standard split pattern, where each token maps directly to input bytes."""
    pre_tok = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported = [
        definition.get("normalizer"),
        pre_tok.get("add_prefix_space"),
        not pre_tok.get("use_regex", True),
    ]
    unsupported += [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in definition.get("added_tokens", []):
        unsupported += [
            re.search(r"[^!-~]|[.,]", token["content"]),
            token["lstrip"],
            token["rstrip"],
        ]
    return (
        pre_tok.get("type") == "ByteLevel"
        and model.get("type") == "BPE"
        and not any(unsupported)
    )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are safe word boundaries.

    A boundary is a space or line feed after a character that cannot be whitespace, or `.` or `,` after a lowercase
    ASCII letter.
    """
    prev3 = content[:-3]
    prev2 = content[1:-2]
    prev1 = content[2:-1]
    current = content[3:]
    is_boundary = np.zeros(len(content) + 1, bool)
    interior = is_boundary[3:-1]
    interior |= (current == ord(" ")) | (current == ord("\n"))
    interior &= (prev1 > ord(" ")) & (prev2 != SPACE_LEAD_OF_TWO)
    interior &= (prev3 < SPACE_LEADS_OF_THREE[0]) | (prev3 > SPACE_LEADS_OF_THREE[1])
    interior |= (
        ((current == ord(".")) | (current == ord(",")))
        & (prev1 >= ord("a"))
        & (prev1 <= ord("z"))
    )
    return is_boundary
