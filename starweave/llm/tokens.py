"""Token ids of whole texts by a tokenizer file."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Between a letter and a symbol every word-splitting tokenizer starts a new piece, so a space may
# stand there; apostrophes may open a contraction and are left alone.
_SEAM = r"([a-z])([!-&(-/:-@\[-`{-~])"
_MOST_WORDS = 1_000_000


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case and white space and never joins words.

    A corpus repeats its words, so the ids of each word are kept (as little-endian unsigned
    32-bit integers) and only new words go through the tokenizer, many per call. Texts are split,
    and their ids put together, as whole Arrow columns: Python handles each different word of a
    call once, however often it occurs. The memory is emptied when it would exceed
    ``_MOST_WORDS`` words.

    The name of a special token in a text, as in "<|endoftext|>", stands for that token, as the
    tokenizer has it, or is ordinary text with ``names_are_text``.
    """

    def __init__(self, tokenizer_json: str, names_are_text: bool = False):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # words never hold a special token
        self.special = [] if names_are_text else [
            t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _learn(self, words: list[bytes]) -> None:
        """Add words: those of letters alone as one text, as each is one piece of it, and the
        others one by one."""
        text = [w.decode() for w in words]
        plain = [i for i, w in enumerate(text) if w.isalpha() and w.lower().isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast(
            [" ".join([text[i] for i in plain])], add_special_tokens=False)[0].ids, "<u4")
        end = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        if len(end) == len(plain):
            raw = ids.tobytes()
            self.known.update(zip([words[i] for i in plain],
                                  [raw[a:b] for a, b in zip([0, *end], end)]))
            words = [w for w in words if w not in self.known]
        for i in range(0, len(words), 1000):
            part = words[i:i + 1000]
            found = self.tokenizer.encode([w.decode() for w in part], is_pretokenized=True,
                                          add_special_tokens=False)
            ids = [b""] * len(part)
            for word, token in zip(found.word_ids, found.ids):
                ids[word] += token.to_bytes(4, "little")
            self.known.update(zip(part, ids))

    def _encode_special(self, text: bytes) -> bytes:
        """The ids of a text that names special tokens, by the tokenizer alone."""
        self.tokenizer.encode_special_tokens = False
        ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        self.tokenizer.encode_special_tokens = True
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """All token ids of each UTF-8 text, four bytes each."""
        special = {i: self._encode_special(text) for i, text in enumerate(texts)
                   if any(name in text for name in self.special)}
        if special:
            others = iter(self.encode([t for i, t in enumerate(texts) if i not in special]))
            return [special[i] if i in special else next(others) for i in range(len(texts))]
        # Letters with combining marks (0xCC leads most of them) must be composed before they are
        # lower-cased: only some small letters have a composed form.
        column = pa.array([text if b"\xcc" in text else text.lower() for text in texts],
                          pa.large_binary())
        column = pc.replace_substring_regex(column, _SEAM, r"\1 \2")
        split = pc.ascii_split_whitespace(column.view(pa.large_string()))
        words = split.values.dictionary_encode()
        asked = words.dictionary.view(pa.large_binary()).to_pylist()
        new = [w for w in asked if w not in self.known]
        if len(self.known) + len(new) > _MOST_WORDS:
            self.known.clear()
            new = asked
        if new:
            self._learn(new)
        ids = pa.array([self.known[w] for w in asked], pa.large_binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()]
        raw = ids.buffers()[2]
        return [raw[a:b].to_pybytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str, names_are_text: bool = False) -> WordEncoder:
    """The encoder of this Python process for a tokenizer, kept between tasks."""
    return WordEncoder(tokenizer_json, names_are_text)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file (a few MB) from where the job starts to every executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
