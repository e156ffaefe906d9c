"""Packing documents into fixed-length token sequences next to lexically similar ones.

Each document is tokenized once. Its whole windows become sequences of their own; the remainder, the
last part shorter than a window, is packed with others. Remainders are sorted by a lexical sketch
and dealt into shards of bounded size. Every shard has a BM25 inverted index over token ids, with
document frequencies of the whole corpus. A seed remainder opens a window and retrieves the unused
remainders of its shard that share any term with it, best first, until the window is full; the one
that no longer fits is cut, and its rest seeds the next window. Copies of a text, the best matches of
all, would teach a model to repeat itself: a window takes only one of them as long as others are left.
All windows are full but the last of a shard, which is split into sequences whose lengths are powers
of two and need no padding either.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.common import written
from ticketflow.session import table

END = 0
_SHARD = 4096
_K1, _B = 1.2, 0.75


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


#: How a byte-level tokenizer cuts a text before merging.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _ranked_bytes(path: str) -> dict[bytes, int] | None:
    """The vocabulary of a byte-level BPE file by bytes, if its ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    if not plain or spec.get("normalizer") or model.get("type") != "BPE":
        return None
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        return None
    # Printable bytes stand for themselves; the others are numbered from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in w): i for w, i in vocabulary.items() if w not in special}


class _Encoder:
    """Token ids of texts, by the faster merger where the file allows it.

    Texts that spell out a special token go through the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = None
        if ranks := _ranked_bytes(path):
            import tiktoken

            merger = tiktoken.Encoding("merger", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
            self.merge = merger.encode_ordinary

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, followed by the end mark."""
        if self.merge is None or any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.merge(text)
        ids.append(END)
        return np.frombuffer(array("I", ids), "<u4")


def _sketch(ids: np.ndarray) -> int:
    """Sorts like texts together: the most frequent token, then a min-hash of the token pairs."""
    top = int(np.bincount(ids).argmax())
    pairs = (ids[:-1].astype(np.uint64) << np.uint64(32)) | ids[1:].astype(np.uint64)
    least = int((pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).min()) if len(pairs) else 0
    return (top << 31) | least


def tokenized(docs: DataFrame, tokenizer: str, window: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its token count, a checksum per whole window, and the ids of the remainder."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, row = _Encoder(tokenizer), TaskContext.get().partitionId() << 36
        for batch in batches:
            rows = []
            for key, text_ in zip(batch["id"], batch["text"]):
                ids = encoder.encode(text_ or "")
                heads = [_crc(ids[i : i + window]) for i in range(0, len(ids) - window + 1, window)]
                rest = ids[len(heads) * window :]
                wide = bool(len(rest)) and int(rest.max()) >= 1 << 16
                code = rest.astype("<u4" if wide else "<u2").tobytes()
                sketch = _sketch(rest) if len(rest) else 0
                rows.append((key, row, len(ids), heads, wide, code, sketch, xxhash.xxh64_intdigest(ids.tobytes()) >> 1))
                row += 1
            yield pd.DataFrame(rows, columns=["id", "row", "tokens", "heads", "wide", "rest", "sketch", "digest"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInPandas(
        encode, f"id {kind}, row long, tokens long, heads array<long>, wide boolean, rest binary, sketch long, digest long"
    )


def _ids(code: bytes, wide: bool) -> np.ndarray:
    return np.frombuffer(code, "<u4" if wide else "<u2").astype(np.int64)


def document_frequencies(rests: DataFrame) -> dict[int, int]:
    """In how many remainders each token id stands; as many entries as the vocabulary at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            seen = [np.unique(_ids(c, w)) for c, w in zip(batch["rest"], batch["wide"])]
            got = np.bincount(np.concatenate(seen)) if seen else total[:0]
            if len(got) > len(total):
                got, total = total, got
            total[: len(got)] += got
        terms = np.flatnonzero(total)
        yield pd.DataFrame({"term": terms, "n": total[terms]})

    counts = rests.select("rest", "wide").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    return {int(t): int(n) for t, n in counts.collect()}


class _Index:
    """BM25 postings of one shard: for each term the remainders that hold it, with their scores."""

    def __init__(self, rests: list[np.ndarray], idf: np.ndarray) -> None:
        lengths = np.array([len(r) for r in rests])
        docs = np.repeat(np.arange(len(rests)), lengths)
        terms = np.concatenate(rests)
        keys, counts = np.unique(terms * len(rests) + docs, return_counts=True)
        self.term, self.doc = keys // len(rests), keys % len(rests)
        norm = _K1 * (1 - _B + _B * lengths / max(lengths.mean(), 1))
        self.score = idf[self.term] * counts * (_K1 + 1) / (counts + norm[self.doc])
        self.starts = np.searchsorted(self.term, np.arange(len(idf) + 1))
        # Terms that many remainders hold have a row with all scores, which adds up faster than postings.
        wide = np.flatnonzero(np.diff(self.starts) > len(rests) // 16)
        self.row = np.full(len(idf), -1)
        self.row[wide] = np.arange(len(wide))
        self.rows = np.zeros((len(wide), len(rests)), np.float32)
        held = self.row[self.term] >= 0
        self.rows[self.row[self.term[held]], self.doc[held]] = self.score[held]
        # All terms of a remainder are its query.
        terms = self.term[np.argsort(self.doc, kind="stable")]
        self.queries = np.split(terms, np.cumsum(np.bincount(self.doc, minlength=len(rests)))[:-1])
        self.size = len(rests)

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """All matches of `seed` among the remainders that are unused now, best first."""
        terms = self.queries[seed]
        rows = self.row[terms]
        total = self.rows[rows[rows >= 0]].sum(axis=0)
        if spans := [slice(self.starts[t], self.starts[t + 1]) for t in terms[rows < 0]]:
            docs = np.concatenate([self.doc[s] for s in spans])
            total = total + np.bincount(docs, np.concatenate([self.score[s] for s in spans]), self.size)
        left, some = np.flatnonzero((total > 0) & unused), 16
        while len(left):
            order = np.argpartition(-total[left], some) if len(left) > some else np.arange(len(left))
            best, left = left[order[:some]], left[order[some:]]
            yield from best[np.argsort(-total[best], kind="stable")].tolist()
            some *= 4


def _fill(
    rests: list[np.ndarray], idf: np.ndarray, window: int, same: np.ndarray | None = None
) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (remainder, start in it, length); only the last may be short.

    Remainders with equal numbers in `same` are of copies of one text.
    """
    index, unused, start = _Index(rests, idf), np.ones(len(rests), bool), np.zeros(len(rests), int)
    same = np.arange(len(rests)) if same is None else same
    copies = np.unique(same, return_inverse=True)[1]
    left = np.bincount(copies)
    next_free, seed = None, None
    pieces: list[tuple[int, int, int]] = []
    inside: set[int] = set()

    def waiting() -> int | None:
        """An unused remainder, one without a copy in the open window if there is any.

        The text with the most copies left goes first, so that they don't pile up at the end.
        """
        some = np.flatnonzero(unused)
        apart = some[~np.isin(same[some], list(inside))] if inside else some
        some = apart if len(apart) else some
        return int(some[np.argmax(left[copies[some]])]) if len(some) else None

    room = window

    def take(doc: int) -> None:
        if unused[doc]:
            unused[doc] = False
            left[copies[doc]] -= 1

    while True:
        if seed is None:
            seed = waiting()
            if seed is None:
                break
        take(seed)
        queue, leftover = [seed], None
        found = None
        while room and leftover is None:
            if not queue:
                if found is None:
                    found = index.neighbours(seed, unused & (same != same[seed]))
                next_free = next((i for i in found if same[i] not in inside), None)
                if next_free is None:
                    break
                take(next_free)
                queue.append(next_free)
            doc = queue.pop()
            length = min(room, len(rests[doc]) - start[doc])
            pieces.append((doc, int(start[doc]), int(length)))
            inside.add(same[doc])
            start[doc] += length
            room -= length
            if start[doc] < len(rests[doc]):
                leftover = doc
        seed = leftover
        if room == 0:
            yield pieces
            pieces, room, inside = [], window, set()
    if pieces:
        yield pieces


def _without_padding(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a short window into sequences whose lengths are powers of two."""
    left = sum(n for _, _, n in pieces)
    pieces = pieces[::-1]
    while left:
        size = room = 1 << (left.bit_length() - 1)
        part = []
        while room:
            doc, start, length = pieces.pop()
            part.append((doc, start, min(length, room)))
            if length > room:
                pieces.append((doc, start + room, length - room))
            room -= part[-1][2]
        left -= size
        yield part


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 1024, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of the documents' token ids and their places in sequences of at most `window` tokens.

    `tokenizer` is a tokenizer file that every executor can read. Returns the document id, start,
    length, ids_crc32, doc_tokens, sequence_id and offset. Every document ends with id 0, so an
    empty or null text is one token. Repeated rows are packed as often as they occur.
    """
    if window & (window - 1):
        raise ValueError("the window must be a power of two")
    encoded = written(tokenized(docs, tokenizer, window, doc_id, text), "tokens")
    frequency = document_frequencies(encoded)
    total = encoded.count()
    top = max(frequency, default=0) + 1
    seen = np.zeros(top)
    seen[list(frequency)] = list(frequency.values())
    idf = np.log1p((total - seen + 0.5) / (seen + 0.5)).astype(np.float32)
    idf[END] = 0  # It ends every document, so sharing it is no match.

    def pack_shard(rows: pd.DataFrame, sequence: int) -> tuple[pd.DataFrame, int]:
        out = []
        for doc, heads in enumerate(rows["heads"]):
            for i, crc in enumerate(heads):
                out.append((doc, i * window, window, crc, sequence, 0))
                sequence += 1
        rests = [_ids(c, w) for c, w in zip(rows["rest"], rows["wide"])]
        done = np.array([len(h) * window for h in rows["heads"]])
        held = [i for i, r in enumerate(rests) if len(r)]
        same = rows["digest"].to_numpy()[held]
        for pieces in _fill([rests[i] for i in held], idf, window, same) if held else ():
            full = sum(n for _, _, n in pieces) == window
            for part in [pieces] if full else _without_padding(pieces):
                offset = 0
                for at, start, length in part:
                    doc = held[at]
                    crc = _crc(rests[doc][start : start + length])
                    out.append((doc, int(done[doc]) + start, length, crc, sequence, offset))
                    offset += length
                sequence += 1
        table_ = pd.DataFrame(out, columns=["doc", "start", "length", "ids_crc32", "sequence_id", "offset"])
        table_["id"] = rows["id"].to_numpy()[table_["doc"]]
        table_["doc_tokens"] = rows["tokens"].to_numpy()[table_["doc"]]
        return table_[["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]], sequence

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, held = TaskContext.get().partitionId() << 40, []
        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= _SHARD:
                rows = pd.concat(held, ignore_index=True)
                held = [rows.iloc[_SHARD:]]
                packed, sequence = pack_shard(rows.iloc[:_SHARD].reset_index(drop=True), sequence)
                yield packed
        if held and (rows := pd.concat(held, ignore_index=True)).size:
            yield pack_shard(rows, sequence)[0]

    kind = docs.schema[doc_id].dataType.simpleString()
    ordered = encoded.repartitionByRange("sketch", "row").sortWithinPartitions("sketch", "row")
    packed = ordered.select("id", "tokens", "heads", "wide", "rest", "digest").mapInPandas(
        pack, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("id", doc_id)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens in training sequences of 1024.

    `tokenizer` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, tables_dir, "documents").select("doc_id", "text"), path)
