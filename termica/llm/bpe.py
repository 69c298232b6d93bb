"""Byte-level BPE encoding and decoding with prefix-sharing trie traversal.

The encoding of a word's prefix is fixed by its last token: it is the encoding
of what comes before that token, plus the token. So the distinct words of a
batch are visited depth first, as a trie, carrying the last token of every
prefix on the path; a prefix that several words share is worked out once. Which
token ends a prefix follows from pairs alone: it is the one that may stand after
the last token of the rest.

Each task encodes its own documents; nothing is shuffled. The tokenizer file is
read on the driver and broadcast (a few MB).
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How byte-level tokenizers split text into words.
SPLIT = regex.compile(
    r" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def _latin_split() -> tuple[re.Pattern, re.Pattern]:
    """Which texts are Latin script only, and the same split for them, which ``re`` does faster."""
    latin = [chr(i) for i in range(0x250)]
    letters, numbers, spaces = (
        "".join(re.escape(c) for c in latin if regex.match(kind, c)) for kind in (r"\p{L}", r"\p{N}", r"\p{White_Space}")
    )
    words = rf" ?[{letters}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
    return re.compile(r"[\0-\u024f]*"), re.compile(rf"{words}|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


LATIN, LATIN_SPLIT = _latin_split()
#: Words longer than this are encoded but not remembered.
LONGEST_KEPT = 64
#: Encoded words a task remembers before it starts anew: some 250 MB.
MOST_KEPT = 1_000_000
#: Documents handed to Spark at a time.
ROWS_OUT = 500


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieEncoder:
    """Encodes texts as the byte-level BPE of a ``tokenizers`` JSON file does, and decodes ids."""

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        model, split = data["model"], data["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or data["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer or a prefix space is supported")
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(t): i for t, i in model["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in data["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        marks = sorted(self.added, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        # A token that its own merges don't lead to never appears.
        self.usable = {t: i for t, i in self.ids.items() if len(t) == 1 or self._merged(t) == [t]}
        self.may_follow: dict[int, bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def _merged(self, text: bytes) -> list[bytes]:
        """Plain BPE: merge the pair of lowest rank until none is left. For one or two tokens' bytes."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.merges.get(p, 1 << 60), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, pair: int) -> bool:
        """Whether the encoding of two tokens' bytes is those two tokens."""
        if len(self.may_follow) > MOST_KEPT:
            self.may_follow.clear()
        left, right = self.tokens[pair >> 32], self.tokens[pair & 0xFFFFFFFF]
        self.may_follow[pair] = known = self._merged(left + right) == [left, right]
        return known

    def encode_words(self, words: list[str]) -> dict[str, tuple[int, ...]]:
        """The ids of each of the distinct ``words``, visited in the order of their trie."""
        out, token_id, known = {}, self.usable.get, self.may_follow.get
        # For the first n bytes of the path: the id of the token that ends them, and where it starts.
        path, last, begin = b"", [-1], [0]
        for text, word in sorted([(w.encode(), w) for w in words]):
            shared, most = 0, min(len(path), len(text))
            while shared < most and path[shared] == text[shared]:
                shared += 1
            del last[shared + 1 :], begin[shared + 1 :]
            path = text
            for end in range(shared + 1, len(text) + 1):
                # One token fits. Mostly the last one has grown; else it is looked for from the shortest on.
                start, short = begin[-1], end
                while True:
                    token = token_id(text[start:end])
                    if token is not None:
                        if not start:
                            break
                        pair = last[start] << 32 | token
                        fits = known(pair)
                        if fits or fits is None and self._follows(pair):
                            break
                    start = short = short - 1
                last.append(token)
                begin.append(start)
            ids, end = [], len(text)
            while end:
                ids.append(last[end])
                end = begin[end]
            out[word] = tuple(reversed(ids))
        return out

    def encode_batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Each text's ids. Special tokens' strings in a text become those tokens."""
        split = []
        for text in texts:
            find = (LATIN_SPLIT if text.isascii() or LATIN.fullmatch(text) else SPLIT).findall
            parts = self.special.split(text) if self.special else [text]
            split.append([w for p in parts for w in ([p] if p in self.added else find(p))])
        if len(self.words) > MOST_KEPT:
            self.words.clear()
        new = {w for words in split for w in words} - self.words.keys() - self.added.keys()
        found = self.encode_words(list(new))
        self.words |= {w: ids for w, ids in found.items() if len(w) <= LONGEST_KEPT}
        rare = {w: ids for w, ids in found.items() if len(w) > LONGEST_KEPT} | {w: (i,) for w, i in self.added.items()}
        known = self.words
        for words in split:
            ids = [known.get(w) or rare[w] for w in words] if rare else map(known.__getitem__, words)
            yield np.fromiter(chain.from_iterable(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


_ENCODERS: dict[int, TrieEncoder] = {}


def _encoder(definition) -> TrieEncoder:
    """This worker's encoder, kept between tasks."""
    key = hash(definition.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TrieEncoder(definition.value)
    return _ENCODERS[key]


def encode_texts(
    docs: DataFrame, tokenizer: str, *, text: str = "text", decode: bool = False, keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``token_ids``, and with ``decoded``, the text those ids give back, if asked for.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file on the driver. Null
    text is encoded as empty and gives an empty list. Input columns named like an
    output are replaced; the others pass through, or only those in ``keep``, and
    every row gives one row.
    """
    outputs = ["token_ids", "decoded"][: 1 + decode]
    docs = docs.drop(*outputs)
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in docs.columns if keep is None or c in keep]
    schema = T.StructType([*docs.select(*kept).schema, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    if decode:
        schema = schema.add("decoded", T.StringType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_OUT):
                batch = whole.slice(at, ROWS_OUT)
                texts = [x or "" for x in batch.column(text).to_pylist()]
                ids = list(encoder.encode_batch(texts))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                new = [pa.ListArray.from_arrays(ends, np.concatenate(ids))]
                if decode:
                    new.append(pa.array(map(encoder.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *new], names=[*kept, *outputs])

    return docs.mapInArrow(encode, schema)
