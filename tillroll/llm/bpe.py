"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a rank file: one token per line, base64 bytes and rank. It is
turned once, on the driver, into a tokenizer of the tokenizers library, which
works on characters: every byte stands for one printable character. Tasks
encode Arrow batches and map token bounds back to bytes and characters.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from tillroll.llm.text_arrays import text_blocks

#: White space as Unicode defines it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_IS_SPACE = re.compile(f"[{_SPACE}]").match
#: The byte-level split never goes on from a visible character to white space, so these pieces encode alone.
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Pieces remembered per worker, each of at most `_LONGEST` characters.
_REMEMBERED, _LONGEST = 400_000, 64


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the tokenizers library.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(rest)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Bytes of each token by id."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def last_merge(token: bytes, rank: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge gives ``token``, found by merging its bytes in rank order."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        order = [rank.get(a + b, len(rank)) for a, b in zip(parts, parts[1:], strict=False)]
        i = order.index(min(order))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


@lru_cache(maxsize=4)
def tokenizer_json(path: str) -> str:
    """The rank file as a serialized tokenizer; a few MB for any corpus."""
    tokens, shown = read_ranks(path), byte_characters()
    rank = {token: i for i, token in enumerate(tokens)}
    text = lambda token: "".join(shown[b] for b in token)
    merges = [tuple(map(text, last_merge(t, rank))) for t in tokens if len(t) > 1]
    tokenizer = Tokenizer(models.BPE(vocab={text(t): i for i, t in enumerate(tokens)}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


class ByteBPE:
    """Encodes texts to ids and ids to bytes. Built once per worker from `tokenizer_json`."""

    def __init__(self, serialized: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self._serialized = serialized
        byte = {c: b for b, c in enumerate(byte_characters())}
        vocab = json.loads(serialized)["model"]["vocab"]
        self.tokens = [b""] * len(vocab)
        for shown, i in vocab.items():
            self.tokens[i] = bytes(byte[c] for c in shown)
        self._lengths = [len(t) for t in self.tokens]
        self._known: dict[str, list[int]] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """Only encoding needs it; workers that decode go without its memory."""
        return Tokenizer.from_str(self._serialized)

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text. A piece met before is looked up."""
        pieces = _PIECES.findall(text)
        known, new = self._known, {}
        # Pieces from a white space to a visible character split alike when joined: one call encodes them all.
        joined = [p for p in set(pieces) if p not in known and _IS_SPACE(p[0]) and not _IS_SPACE(p[-1])]
        if joined:
            ids = self._tokenizer.encode("".join(joined), add_special_tokens=False).ids
            ends = np.cumsum([self._lengths[i] for i in ids])
            cuts = np.searchsorted(ends, np.cumsum([len(p.encode()) for p in joined])) + 1
            new = {p: ids[i:j] for p, i, j in zip(joined, [0, *cuts.tolist()], cuts.tolist(), strict=False)}
        for piece in {pieces[0], pieces[-1]} if pieces else ():
            if piece not in known and piece not in new:
                new[piece] = self._tokenizer.encode(piece, add_special_tokens=False).ids
        if len(known) > _REMEMBERED:
            known = {p: known[p] for p in set(pieces) if p in known}
        known.update((p, ids) for p, ids in new.items() if len(p) <= _LONGEST)
        self._known = known
        found = known | new if any(len(p) > _LONGEST for p in new) else known
        return list(chain.from_iterable(map(found.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        """The exact bytes; a list that stops inside a character gives part of it."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def char_ends(self, ids: list[int]) -> np.ndarray:
        """For each token, how many characters of the text are begun by its end.

        Tokens that split one character share its position.
        """
        data = np.frombuffer(self.decode(ids), np.uint8)
        begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        return begun[np.cumsum([self._lengths[i] for i in ids])]


@lru_cache(maxsize=2)
def _loaded(serialized: str) -> ByteBPE:
    return ByteBPE(serialized)


def encode(docs: DataFrame, ranks: str, text: str = "text", ends: bool = False) -> DataFrame:
    """Add ``token_ids`` and, with ``ends``, ``token_ends``: the characters begun by each token's end.

    NULL and empty texts get empty lists. Columns of these names are replaced.
    ``ranks`` is a rank file that the driver can read.
    """
    serialized = docs.sparkSession.sparkContext.broadcast(tokenizer_json(ranks))
    new = ["token_ids", "token_ends"][: 1 + ends]
    kept = docs.drop(*new)
    schema = kept.select("*", *[F.lit(None).cast("array<int>").alias(name) for name in new]).schema

    def run(batches):
        bpe = _loaded(serialized.value)
        for block in text_blocks(batches, text):
            ids = [bpe.encode(t or "") for t in block.rows[text].to_pylist()]
            lists = [ids, [bpe.char_ends(x) if x else [] for x in ids]] if ends else [ids]
            columns = [pa.array(x, pa.list_(pa.int32())) for x in lists]
            yield pa.RecordBatch.from_arrays([*block.rows.columns, *columns], names=[*block.rows.schema.names, *new])

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; NULL lists give no bytes."""
    serialized = encoded.sparkSession.sparkContext.broadcast(tokenizer_json(ranks))
    kept = encoded.drop("decoded")
    schema = kept.select("*", F.lit(b"").cast("binary").alias("decoded")).schema

    def run(batches):
        bpe = _loaded(serialized.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                new = pa.array([bpe.decode(x or []) for x in part[ids].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, new], names=[*part.schema.names, "decoded"])

    return kept.mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every text, decode the ids again, and return counts and digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: the SHA-256 of the
    decimal ids joined by one space, and of the decoded bytes.
    """
    serialized = docs.sparkSession.sparkContext.broadcast(tokenizer_json(ranks))

    def run(batches):
        bpe = _loaded(serialized.value)
        decimal = [str(i).encode() for i in range(len(bpe.tokens))]
        for block in text_blocks(batches):
            ids = [bpe.encode(t or "") for t in block.rows["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows["doc_id"],
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(b" ".join(map(decimal.__getitem__, x))).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids]),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, by the vocabulary in ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
