"""Repair of damaged conversations: find faulty rows, restore the order of roles.

The rows are put in order once, by a range shuffle that spreads a long
conversation over many partitions.  What the parser has to know about a row is
one character, so a conversation reaches it as a short string; texts stay where
they are until the edits are applied to them.  See
:mod:`roadwatch.llm.role_grammar` for the grammar and the costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.role_grammar import UNUSABLE, cheapest_repair, remembered_repair
from roadwatch.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\f\r"
# Rows of one conversation are gathered in runs of at most this many first.
RUN_ROWS = 1 << 16
TIE_CHARS = 64
REMEMBERED_ROWS = 64
ROLES = {"u": "user", "a": "assistant"}


def _last_character(text: str) -> Column:
    """The last character that isn't white space; empty for a blank text."""
    return F.right(F.rtrim(F.col(text), F.lit(WHITE_SPACE)), F.lit(1))


def ordered_rows(rows: DataFrame) -> DataFrame:
    """The rows with their ``place`` in the order (conv_id, turn, role, text), written once.

    Null turns come first; a null role or text counts as empty.  Texts that
    start with the same 64 characters are ordered by their hash, and equal rows
    by where they were read, so that even these spread over the partitions.
    """
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "start", "text_key", "copy"]
    return stored(rows.withColumn("start", F.left("text", F.lit(TIE_CHARS))).withColumn("text_key", F.sha2("text", 256))
                  .withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
                  .drop("start", "copy").withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def row_faults(rows: DataFrame) -> DataFrame:
    """The first fault of every ordered row: blank, duplicate, truncated or none (null)."""
    last = _last_character("text")
    firsts = rows.groupBy("conv_id", "role", "text_key").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    # Places are unique, so the join spreads evenly however often a row repeats.
    return (rows.select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), last.alias("last"))
            .join(firsts, "place", "left")
            .withColumn("fault", F.when(F.col("last") == "", "blank").when(F.col("is_first").isNull(), "duplicate")
                        .when(~F.col("last").rlike("[.!?]"), "truncated"))
            .drop("last", "is_first"))


def _repairs(rows: pd.Series) -> pd.DataFrame:
    found = [(remembered_repair if len(r) <= REMEMBERED_ROWS else cheapest_repair)(r) for r in rows]
    return pd.DataFrame(found, columns=["cost", "audit", "roles"])


def _illegal_neighbours(initials: pd.Series) -> pd.Series:
    return initials.map(lambda s: sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(s, s[1:])))).astype("int64")


def repair_plans(faults: DataFrame) -> DataFrame:
    """One row per conversation with rows: the faults found in it and its cheapest repair."""
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE).when(F.col("fault") == "truncated", F.upper(initial))
            .otherwise(initial))
    run = F.floor(F.col("place") / RUN_ROWS)
    illegal = F.pandas_udf(_illegal_neighbours, "long")
    repairs = F.pandas_udf(_repairs, "cost long, audit string, roles string")
    # A run's rows have places one after another, since the conversation is contiguous.
    in_order = F.array_sort(F.collect_list(F.struct("place", initial.alias("initial"), code.alias("code"))))
    runs = (faults.groupBy("conv_id", run.alias("run"))
            .agg(in_order.alias("rows"), *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
            .select("*", F.array_min("rows.place").alias("first"), F.size("rows").alias("n"),
                    F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.code", "").alias("codes")).drop("rows"))
    # One character per row: no more than the audit that the result holds anyway.
    whole = (runs.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("first", "n", "initials", "codes"))).alias("runs"),
                  *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")]))
    turns = faults.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy(F.col("conv_id").alias("of_conv_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    return stored(whole.join(turns, F.col("conv_id").eqNullSafe(F.col("of_conv_id")))
                  .select("conv_id", "gaps", "blank", "duplicate", "truncated",
                          illegal(F.array_join("runs.initials", "")).alias("illegal"),
                          repairs(F.array_join("runs.codes", "")).alias("repair"), "runs.first", "runs.n")
                  .select("*", "repair.*").drop("repair"), "repair-plans")


_STEP = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("new_role", pa.string())])


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit: conv_id, step, the place of the row it treats, edit, role."""
    for batch in batches:
        for plan in batch.to_pylist():
            audit = np.frombuffer(plan["audit"].encode(), np.uint8)
            roles = np.frombuffer(plan["roles"].encode(), np.uint8)
            taken = audit != ord("I")
            places = np.full(len(audit), -1, np.int64)
            places[taken] = np.concatenate([np.arange(first, first + n) for first, n in zip(plan["first"], plan["n"])])
            steps = np.flatnonzero(audit != ord("D"))
            yield pa.RecordBatch.from_pydict({
                "conv_id": [plan["conv_id"]] * len(steps), "step": steps,
                "place": pa.array(places[steps], mask=places[steps] < 0),
                "edit": [chr(c) for c in audit[steps]], "new_role": [ROLES.get(chr(c)) for c in roles[steps]]}, _STEP)


def repaired_rows(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, step (their order), turn, role, text, edit (K, R or I)."""
    steps = plans.select("conv_id", "audit", "roles", "first", "n").mapInArrow(
        _steps, "conv_id long, step long, place long, edit string, new_role string")
    texts = rows.select("place", "turn", "role", "text")
    kept = steps.where("place IS NOT NULL").join(texts, "place").drop("place")
    added = steps.where("place IS NULL").select("conv_id", "step", "edit", "new_role", F.lit(None).cast("long").alias("turn"),
                                                F.lit("").alias("role"), F.lit("").alias("text"))
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))
    return kept.unionByName(added).select("conv_id", "step", "turn", role.alias("role"), "text", "edit")


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, started = None, None, False

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([current], pa.int64()), "repaired_sha256": [digest.hexdigest()]})

    for batch in batches:
        for conv_id, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
            if not started or conv_id != current:
                if started:
                    yield finished()
                current, digest, started = conv_id, hashlib.sha256(), True
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
    if started:
        yield finished()


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines.

    A hash has to read its text in order, so each conversation streams through
    one task, a batch of rows at a time.
    """
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "role", "text")
            .mapInArrow(_hash_lines, "conv_id long, repaired_sha256 string"))


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    ``rows`` has conv_id, turn, role and text; ``conversations`` has the conv_id
    of every conversation to report, also of those without rows: these have
    zeros, an empty audit and the hash of an empty text.  Other columns are
    ignored.  Rows without a conv_id form one conversation.  Texts of any
    length are read whole; repeated rows are duplicates; an empty table gives
    an empty report.
    """
    rows = ordered_rows(rows)
    plans = repair_plans(row_faults(rows))
    hashes = conversation_hashes(repaired_rows(rows, plans))
    found = plans.drop("roles", "first", "n").join(hashes, plans.conv_id.eqNullSafe(hashes.conv_id), "left").drop(hashes.conv_id)
    wanted = conversations.select(F.col("conv_id").alias("wanted")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (wanted.join(found, F.col("wanted").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("wanted").alias("conv_id"), *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
