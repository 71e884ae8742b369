"""Pack tokenised documents into sequences of a fixed length by best fit.

Each partition packs its own documents, largest pieces first, each into the fullest
sequence that still has room. Its emptiest sequences then travel up a tree as items:
each node packs those of a few partitions again. Only lengths and numbers move there,
never tokens, and a node passes on a fixed number of sequences at most; the others
are final as they are.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from customer_value.llm.words import limit_batches
from customer_value.session import reliable_checkpoint
from customer_value.sources.readers import table_path

LENGTH = 1024
END_OF_TEXT = 2
FAN_IN = 16
CARRIED = 64

# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space that the faster encoder can't take in one piece.
LONG_SPACE = re.compile(r"\s{65536}")


@cache
def load_encoder(path: str) -> Callable[[str], list[int]]:
    """Function from a text to its ids, for a byte-level BPE vocabulary in a ``tokenizer.json`` file.

    Ids follow the order of the merges in such files, so the faster tiktoken gives the same ids
    as tokenizers. Texts that hold a special token or very long white space go to tokenizers.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        description = json.load(file)
    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = [token["content"] for token in description["added_tokens"]]
    ranks = {bytes(byte_of[c] for c in token): i for token, i in description["model"]["vocab"].items()
             if token not in special and all(c in byte_of for c in token)}
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_file(path)

    def encode(text: str) -> list[int]:
        if any(token in text for token in special) or len(text) >= 65536 and LONG_SPACE.search(text):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def best_fit(sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and place in it for each item, largest items first; and how full each bin is."""
    bins, places = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms, filled = 0, []  # bit r of rooms: some bin has room for exactly r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = length, len(filled)
            filled.append(0)
        bins[i], places[i] = b, filled[b]
        filled[b] += size
        if room > size:
            with_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins, places, np.array(filled, dtype=np.int64)


def _carried(filled: np.ndarray) -> np.ndarray:
    """Whether each bin is among the emptiest, which may still take or join others."""
    out = np.zeros(len(filled), dtype=bool)
    out[np.argsort(filled, kind="stable")[:CARRIED]] = True
    return out & (filled <= LENGTH * 7 // 8)


def _pack_partition(tokenizer: str):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = load_encoder(tokenizer), TaskContext.get().partitionId()
        columns: list[list[np.ndarray]] = []
        for batch in batches:
            rows = []
            for doc, text in enumerate(batch["text"]):
                ids = np.array([*encode(text or ""), END_OF_TEXT], dtype="<u4")
                cuts = [0, *range(len(ids) % LENGTH or LENGTH, len(ids) + 1, LENGTH)]
                rows += [(doc, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            made = np.array(rows, dtype=np.int64).reshape(-1, 5)
            columns.append([batch["doc_id"].values[made[:, 0]], *made.T[1:]])
        if not columns:
            return
        doc_id, piece, start, length, crc = (np.concatenate(c) for c in zip(*columns))
        bins, places, filled = best_fit(length)
        open_fill = np.where((places == 0) & _carried(filled)[bins], filled[bins], 0)
        yield pd.DataFrame({"doc_id": pd.array(doc_id, dtype="Int64"), "piece": piece, "start": start, "length": length,
                            "ids_crc32": crc, "sequence_id": (part << 36) + bins, "offset": places,
                            "part": part, "open_fill": open_fill})
    return pack


def _pack_node(items: pd.DataFrame) -> pd.DataFrame:
    items = items.sort_values("item", ignore_index=True)
    bins, places, filled = best_fit(items["fill"].values)
    lead = np.zeros(len(filled), dtype=np.int64)
    lead[bins[places == 0]] = items["item"].values[places == 0]
    return pd.DataFrame({"item": items["item"], "into": lead[bins], "shift": places, "node": items["node"] // FAN_IN,
                         "fill": np.where((places == 0) & _carried(filled)[bins], filled[bins], 0)})


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Place of every document of ``docs`` (``doc_id``, ``text``) in sequences of 1024 tokens.

    Each document ends with an end-of-text token; a null text is empty. Only documents
    longer than a sequence are cut, and then the first piece is the short one.
    ``tokenizer`` is the path of a byte-level ``tokenizer.json`` on every machine.

    Returns one row a piece: ``doc_id``, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Other columns of
    ``docs`` are ignored.
    """
    limit_batches(docs.sparkSession)
    pieces = reliable_checkpoint(docs.select("doc_id", "text").mapInPandas(
        _pack_partition(tokenizer), "doc_id long, piece int, start long, length long, ids_crc32 long, "
        "sequence_id long, offset long, part long, open_fill long"))
    items = pieces.where("open_fill > 0").select(F.col("sequence_id").alias("item"), F.col("open_fill").alias("fill"),
                                                 F.expr(f"part div {FAN_IN}").alias("node"))
    top = pieces.agg(F.max("part")).first()[0] or 0
    moves = None
    while True:
        packed = reliable_checkpoint(items.groupBy("node").applyInPandas(
            _pack_node, "item long, into long, shift long, node long, fill long"))
        step = packed.select("item", "into", "shift")
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("item").alias("into"), F.col("into").alias("last"), F.col("shift").alias("more"))
            moves = moves.join(later, "into", "left").select(
                "item", F.coalesce("last", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"))
        top //= FAN_IN
        if not top:
            break
        items = packed.where("fill > 0").select("item", "fill", "node")
    moves = moves.withColumnRenamed("item", "sequence_id")
    return pieces.join(moves, "sequence_id", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens from all documents, with the vocabulary in $TOKENIZER_DIR."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
