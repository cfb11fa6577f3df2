"""Exact Jaccard self-join of texts on word shingles, with token-combination prefixes.

Two sets can only reach the threshold if few shingles of either are missing from the other.
With all shingles in one global order, rare ones first, the first ones of each set (its
prefix) must therefore share a shingle.  Shingles found in one text only can never be
shared: a text with more of them than the threshold forgives links with nothing and needs
no search.  Shingles that a large share of all texts hold form the frequent class.  They
come last, and a short text whose prefix reaches them has it extended by one shingle and
is indexed by pairs of them, since one of them alone says little.  A long text would have
too many pairs and is indexed by single shingles throughout.

1. Equal texts in a slice of the input count once; frequent shingles are found by their share.
2. Shingles travel in packed blocks to where they are counted; only shared ones travel back.
3. Texts that share an index entry with the same text form a candidate group, and within each
   group, block by block, all overlaps are computed exactly.
4. Links become connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import words as W
from tillcast.llm.graph import connected_components
from tillcast.llm.tables import keep, partitions, small, without_ids, without_repeats
from tillcast.session import ship_package

#: A shingle is frequent if at least this share of texts, and this many, hold it.
FREQUENT_SHARE, FREQUENT_LEAST = 0.02, 1000
#: Texts up to this many shingles are indexed by pairs of frequent shingles.
PAIRED_UP_TO = 64
#: Texts compared with each other at once are two blocks of about this many.
BLOCK = 128

_LOW = 48
_FACT = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("same", pa.binary()), ("signs", pa.list_(pa.int64())),
                   ("shared", pa.binary())])


def similar_texts(docs: DataFrame, size: int = 4, percent: int = 85, id_col: str = "doc_id",
                  text_col: str = "text", frequent_share: float = FREQUENT_SHARE,
                  frequent_least: int = FREQUENT_LEAST, paired_up_to: int = PAIRED_UP_TO) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Texts link when 100 * intersection >= ``percent`` * union of their shingle sets, and
    ``component_id`` is the smallest id reachable by links, itself included.  Null, empty
    and blank texts have no shingles and link with nothing.  Rows that repeat an id come back
    as often and share their component; a row without an id has none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    often = frequent_shingles(texts, size, frequent_share, frequent_least)
    bits = max(4, (4 * partitions(spark) - 1).bit_length())
    facts = keep(_facts(texts, size, percent, bits, often, paired_up_to))

    found = facts.where("shared IS NOT NULL AND id IS NOT NULL")
    first = keep(found.groupBy("same").agg(F.min("id").alias("first"), (F.count("*") > 1).alias("repeated")))
    repeated = small(first.where("repeated").select("same", "first"))  # sent to the texts, so that a text with very many copies stays spread out
    copies = found.select("id", "same").join(repeated, "same").select("id", "first").where("id <> first")
    index = found.join(first.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    links = _links(keep(index), percent)
    classes = connected_components(copies.union(links))
    return (facts.join(classes, facts.id == classes.node, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def frequent_shingles(texts: DataFrame, size: int, share: float, least: int) -> np.ndarray:
    """Sorted hashes of the shingles that at least ``share`` of all texts hold.

    There are at most 1 / ``share`` times as many as a text has shingles on average, at any
    size of the input.  Only shingles that reach half of the share in some slice of a
    thousand texts are counted over all slices, which map-side sums keep small.
    """
    def count(batches):
        for batch in batches:
            for part in W.text_slices(batch, "text"):
                tokens, offsets = W.shingle_sets(*W.hash_words(part.column("text")), size)
                tokens = np.sort(tokens)
                edge = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1], [True]))) if len(tokens) else np.zeros(1, int)
                many = np.diff(edge)
                pick = many >= max(2, share / 2 * part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(tokens[edge[:-1]][pick].astype(np.int64), -1)),
                     pa.array(np.append(many[pick], part.num_rows))], names=["token", "texts"])

    counted = keep(texts.select("text").mapInArrow(count, "token long, texts long").groupBy("token").agg(F.sum("texts").alias("texts")))
    total = counted.where("token = -1").agg(F.sum("texts")).first()[0] or 0
    rows = counted.where((F.col("token") >= 0) & (F.col("texts") >= max(least, share * total))).select("token").collect()
    return np.sort(np.array([r[0] for r in rows], np.uint64))


def _pack(values: np.ndarray) -> bytes:
    """Six bytes for each number below 2**48."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8).reshape(-1, 6)
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, :6] = raw
    return out.view("<u8").ravel()


def _facts(texts: DataFrame, size: int, percent: int, bits: int, often: np.ndarray, paired: int) -> DataFrame:
    """Per text its number of shingles and, if it may link, its index entries and shared shingles."""
    shift = np.uint64(W.SET_BITS - bits)
    low = np.uint64((1 << (W.SET_BITS - bits)) - 1)
    often_known = texts.sparkSession.sparkContext.broadcast(often)

    def ask(batches):
        """Deal each slice's shingles out by hash: a row per slice and bucket."""
        number = 0
        for batch in batches:
            for part in W.text_slices(batch, "text"):
                block = (TaskContext.get().partitionId() << 32) + number
                number += 1
                tokens, offsets = W.shingle_sets(*W.hash_words(part.column("text")), size)
                n = np.diff(offsets)
                owner = np.repeat(np.arange(len(n)), n)
                spread = W.mix(tokens + np.uint64(1))
                same = np.zeros((len(n), 2), np.uint64)
                full = n > 0
                if len(tokens):
                    same[full, 0] = np.add.reduceat(spread, offsets[:-1][full])
                    same[full, 1] = np.bitwise_xor.reduceat(W.mix(spread), offsets[:-1][full])
                known = often_known.value
                common = np.isin(tokens, known) if len(known) else np.zeros(len(tokens), bool)
                ids = part.column("id")
                header = {"ids": ids.fill_null(0).to_numpy().tobytes(), "null": np.asarray(ids.is_null()).tobytes(),
                          "n": n.tobytes(), "same": same.tobytes(),
                          "often_n": np.bincount(owner[common], minlength=len(n)).tobytes(), "often": tokens[common].tobytes()}
                tokens, owner = tokens[~common], owner[~common]
                bucket = (tokens >> shift).astype(np.int64)
                order = np.argsort(bucket.astype(np.uint16 if bits <= 16 else np.int64), kind="stable")
                tokens, owner = tokens[order] & low, owner[order]
                cut = np.searchsorted(bucket[order], np.arange((1 << bits) + 1))
                home = block % (1 << bits)
                rows = [k for k in range(1 << bits) if cut[k + 1] > cut[k] or k == home]
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows, pa.int32()), pa.array([block] * len(rows), pa.int64()),
                    pa.array([np.bincount(owner[cut[k]:cut[k + 1]], minlength=len(n)).astype(np.uint32).tobytes() for k in rows], pa.binary()),
                    pa.array([_pack(tokens[cut[k]:cut[k + 1]]) for k in rows], pa.binary()),
                    pa.array([header if k == home else None for k in rows], _HEADER)],
                    names=["bucket", "block", "per_text", "tokens", "header"])

    def answer(table):
        """Count a bucket's shingles over all texts; send back those that several hold."""
        got = [_unpack(x) for x in table.column("tokens").to_pylist()]
        all_tokens = np.concatenate(got)
        order = np.argsort(all_tokens)
        ranked = all_tokens[order]
        edge = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1], [True]))) if len(ranked) else np.zeros(1, int)
        texts_with = np.empty(len(ranked), np.int64)
        texts_with[order] = np.repeat(np.diff(edge), np.diff(edge))
        level = np.minimum(255, 8 * np.log2(np.maximum(1, texts_with))).astype(np.uint8)
        per_text, tokens, levels, at = [], [], [], 0
        for own, counts in zip(got, table.column("per_text").to_pylist(), strict=True):
            here = level[at:at + len(own)]
            at += len(own)
            counts = np.frombuffer(counts, np.uint32)
            owner = np.repeat(np.arange(len(counts)), counts)
            shared = here > 0
            per_text.append(np.bincount(owner[shared], minlength=len(counts)).astype(np.uint32).tobytes())
            tokens.append(_pack(own[shared]))
            levels.append(here[shared].tobytes())
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "per_text": pa.array(per_text, pa.binary()),
                         "tokens": pa.array(tokens, pa.binary()), "levels": pa.array(levels, pa.binary()), "header": table.column("header")})

    def gather(table):
        """Put a slice's texts together again and choose what each is indexed by."""
        head = next(x for x in table.column("header").to_pylist() if x)
        ids, null = np.frombuffer(head["ids"], np.int64), np.frombuffer(head["null"], bool)
        n, same = np.frombuffer(head["n"], np.int64), np.frombuffer(head["same"], np.uint64).reshape(-1, 2)
        often_n, often_all = np.frombuffer(head["often_n"], np.int64), np.frombuffer(head["often"], np.uint64)
        tokens, levels, owner = [], [], []
        for bucket, counts, own, level in zip(*(table.column(c).to_pylist() for c in ("bucket", "per_text", "tokens", "levels")), strict=True):
            tokens.append(_unpack(own) | (np.uint64(bucket) << shift))
            levels.append(np.frombuffer(level, np.uint8))
            owner.append(np.repeat(np.arange(len(n)), np.frombuffer(counts, np.uint32)))
        tokens, levels, owner = np.concatenate(tokens), np.concatenate(levels), np.concatenate(owner)
        shared_n = np.bincount(owner, minlength=len(n))
        spare = n - -(-percent * n // 100)  # shingles of a text that a partner may lack
        alone = n - shared_n - often_n
        live = (n > 0) & (alone <= spare)
        pick = live[owner]
        tokens, levels, owner = tokens[pick], levels[pick], owner[pick]
        order = np.lexsort((tokens, levels, owner))
        tokens, start = tokens[order], np.concatenate(([0], np.cumsum(np.where(live, shared_n, 0))))
        often_start = np.concatenate(([0], np.cumsum(often_n)))
        signs, shared = [None] * len(n), [None] * len(n)
        for i in np.flatnonzero(live):
            rare, common = tokens[start[i]:start[i + 1]], often_all[often_start[i]:often_start[i + 1]]
            left = spare[i] + 1 - alone[i]
            chosen = [W.mix(rare[:left])]
            left -= len(rare)
            if left > 0 and len(common):
                if 100 * n[i] >= percent * paired:
                    chosen.append(W.mix(common[:left]))
                if n[i] <= paired:
                    a, b = np.triu_indices(len(common[:left + 1]), 1)
                    chosen.append(W.mix(W.mix(common[a]) + common[b]))
            signs[i] = np.concatenate(chosen).view(np.int64)
            shared[i] = np.concatenate([rare, common]).tobytes()
        return pa.Table.from_arrays([pa.array(ids, mask=null), pa.array(n), pa.array([x.tobytes() for x in same], pa.binary()),
                                     pa.array(signs, pa.list_(pa.int64())), pa.array(shared, pa.binary())], schema=_FACT)

    header = "struct<ids: binary, null: binary, n: binary, same: binary, often_n: binary, often: binary>"
    asked = texts.mapInArrow(ask, f"bucket int, block long, per_text binary, tokens binary, header {header}")
    answered = asked.groupBy("bucket").applyInArrow(
        answer, f"block long, bucket int, per_text binary, tokens binary, levels binary, header {header}")
    return answered.groupBy("block").applyInArrow(
        gather, "id long, n long, same binary, signs array<long>, shared binary")


_HEADER = pa.struct([(c, pa.binary()) for c in ("ids", "null", "n", "same", "often_n", "often")])


def candidate_groups(entries: DataFrame) -> DataFrame:
    """Columns ``hub`` and ``id``: groups such that texts with a common index entry share at least one.

    ``entries`` has id and sign.  Each entry stands for the smallest id that has it, its hub, so a group
    holds only texts that share an entry with its hub.  Near copies mostly have the same few hubs, and
    texts that merely hang together through others are never compared.
    """
    hubs = keep(entries.groupBy("sign").agg(F.min("id").alias("hub"), F.count("*").alias("texts"))
                .where("texts > 1").select("sign", "hub"))
    return entries.join(hubs, "sign").select("hub", "id").distinct()


def _links(index: DataFrame, percent: int) -> DataFrame:
    """Edges that join all texts of each class of linked texts, each edge within a class."""
    groups = keep(candidate_groups(index.select("id", F.explode("signs").alias("sign"))))
    blocks = keep(groups.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = (groups.join(blocks, "hub").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(table):
        ids, n = table.column("id").to_numpy(), table.column("n").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shared").to_pylist()]
        owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        _, place, many = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        useful = many > 1
        column = np.where(useful, np.cumsum(useful) - 1, -1)[place]
        owner, column = owner[column >= 0], column[column >= 0]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        both = np.zeros((len(ids), len(ids)), np.float32)
        width = 8192
        for at in range(0, int(useful.sum()), width):
            a, b = np.searchsorted(column, (at, at + width))
            held = np.zeros((len(ids), width), np.float32)
            held[owner[a:b], column[a:b] - at] = 1
            both += held @ held.T
        both = both.astype(np.int64)
        near = 100 * both >= percent * (n[:, None] + n[None, :] - both)
        label = np.arange(len(ids))
        ranked = np.argsort(ids)
        near, ids = near[np.ix_(ranked, ranked)], ids[ranked]
        np.fill_diagonal(near, True)
        while True:  # the smallest label among the linked texts, until it settles
            low = np.where(near, label[None, :], len(ids)).min(axis=1)
            low = low[low]
            if (low == label).all():
                break
            label = low
        far = label != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[far]), "b": pa.array(ids[label[far]])})

    return (pairs.join(index.select("id", "n", "shared"), "id").groupBy("hub", "low", "high")
            .applyInArrow(compare, "a long, b long"))


def one_per_class(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of similar texts, the one with the smallest id.

    Of rows that repeat id and text one stays; rows without an id or words stay.
    """
    classes = similar_texts(docs, size, percent, id_col, text_col)
    rest = without_ids(docs, classes.where(F.col("component_id") != F.col(id_col)).select(id_col), id_col)
    return without_repeats(rest, id_col, text_col)
