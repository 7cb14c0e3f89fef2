"""Repair the turns of chat conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns in alternation, and
ends with an assistant turn; an empty one is sound, too. Edits keep, delete or re-role a turn or
insert an empty one. The cheapest repair is a lightest derivation: an item says that the first k
turns can be repaired so that the last role left is r. Edits derive items from items, at a cost and
with a letter added to the audit. Items are taken from an agenda by (cost, audit). Both only grow
along a derivation, and equal costs keep their order when edits are added, so an item is final when
it is first taken.

No conversation has to fit a task. Turns are put in order by range and cut into short pieces. A piece
is solved for every role that can precede it, and solved pieces are joined by the same agenda, many at
a time, until one is left for each conversation. Only its audit, a letter per edit, is ever in one place.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.sources.workspace import scratch_folder

#: Turns of a piece, and pieces that are joined at a time.
PIECE = 64
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Which roles (s, u, a for system, user, assistant) may follow the last one left; "-" is none yet.
FOLLOWS = {"-": "su", "s": "u", "u": "a", "a": "u"}
#: A conversation may end here.
ENDS = ("-", "a")

_Ways = Mapping[tuple[str, str], tuple[int, str]]  # (role before, role after): (cost, audit)
_WAYS = "array<struct<before: string, after: string, cost: long, audit: string>>"


def turn_edits(code: str) -> _Ways:
    """What can be done with one turn.

    ``code`` is the initial of its role (x for any other role): in lower case for a sound turn, in
    upper case for a truncated one. Any digit stands for a turn that has to go.
    """
    ways = {(last, last): (DELETE, "D") for last in FOLLOWS}
    if not code.isdigit():
        extra = TRUNCATED if code.isupper() else 0
        for last, following in FOLLOWS.items():
            for role in following:
                if role == code.lower():
                    ways[last, role] = extra, "K"
                elif role != "s":
                    ways[last, role] = REROLE + extra, "R"
    return ways


_EDITS = {code: turn_edits(code) for code in "suaxSUAX1234"}


def lightest(steps: Sequence[_Ways], before: str) -> dict[str, tuple[int, str]]:
    """The least (cost, audit) of going through all ``steps``, for each role that can be last then."""
    final: dict[tuple[int, str], tuple[int, str]] = {}
    goals = {(len(steps), role) for role in ("-sua" if before == "-" else "sua" if before == "s" else "ua")}
    agenda = [(0, "", 0, before)]
    while agenda and goals:
        cost, audit, k, last = heapq.heappop(agenda)
        if (k, last) in final:
            continue
        final[k, last] = cost, audit
        goals.discard((k, last))
        for role in FOLLOWS[last].replace("s", ""):
            heapq.heappush(agenda, (cost + INSERT, audit + "I", k, role))
        if k < len(steps):
            for (role_before, role), (more, letters) in steps[k].items():
                if role_before == last and (k + 1, role) not in final:
                    heapq.heappush(agenda, (cost + more, audit + letters, k + 1, role))
    return {last: found for (k, last), found in final.items() if k == len(steps)}


def _solve(steps: Sequence[_Ways]) -> list[dict]:
    return [
        {"before": before, "after": after, "cost": cost, "audit": audit}
        for before in FOLLOWS
        for after, (cost, audit) in lightest(steps, before).items()
    ]


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per letter of every audit: turn it belongs to, place among the turns left, role given."""
    for batch in batches:
        for k in range(batch.num_rows):
            letters = np.frombuffer(batch.column("audit")[k].as_py().encode(), np.uint8)
            turn, left = np.cumsum(letters != ord("I")) - 1, np.cumsum(letters != ord("D")) - 1
            for at in range(0, len(letters), 1 << 16):
                part = slice(at, at + (1 << 16))
                names = np.where((left[-1] - left[part]) % 2 == 0, "assistant", "user")  # the last is an assistant
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column("conv_id")[k].as_py()] * len(names), batch.column("conv_id").type),
                        pa.array(turn[part], mask=letters[part] == ord("I")),
                        pa.array(left[part]),
                        pa.array([chr(x) for x in letters[part]]),
                        pa.array(names.tolist()),
                    ],
                    ["conv_id", "number", "position", "edit", "given"],
                )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation and repair it at the least cost.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    taken by ``turn``, NULL first, then by role and text. A NULL role or text counts as one space.
    Rows without a conv_id belong to no conversation and are left out.

    The first fault of a turn counts: ``blank`` has nothing but ASCII white space, ``duplicate`` has
    the role and text of an earlier turn, ``truncated`` does not end with ``.``, ``!`` or ``?``. Blank
    and duplicate turns have to go. A truncated turn that stays costs extra.

    Returns two tables. The report has a row per conversation: ``conv_id``, ``gaps`` (numbers missing
    between its first and last ``turn``), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours that are not system-user, user-assistant or assistant-user), ``cost`` and ``audit``, a
    letter per edit: K keep, R re-role, D delete, I insert. Of equally cheap repairs, the one with the
    least audit is taken. The other table has the repaired turns: ``conv_id``, ``position`` (from 0),
    ``edit``, ``role`` and ``text``. Empty input gives empty tables.
    """
    spark = turns.sparkSession
    folder = scratch_folder(spark, "conversations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    full = [F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")]
    ordered = (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", *full)
        .repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id())
    )
    ordered = stored(ordered, "turns")

    white = r"[\x20\x09-\x0D]"
    initial = F.substring("role", 1, 1)
    marked = ordered.select(
        "conv_id",
        "place",
        "role",
        F.md5("text").alias("digest"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("code"),
        F.col("text").rlike(rf"\A{white}*\z").alias("blank"),
        (~F.col("text").rlike(rf"[.!?]{white}*\z")).alias("open"),
    )
    alike = ["conv_id", "role", "digest"]
    repeated = marked.groupBy(*alike).agg(F.min("place").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.expr("case when blank then 'blank' when place > original then 'duplicate' when open then 'truncated' end")
    judged = marked.join(repeated, alike, "left").select("conv_id", "place", "code", fault.alias("fault"))
    code = F.expr("case when fault = 'truncated' then upper(code) when fault is null then code else translate(code, 'suax', '1234') end")
    faults = ("blank", "duplicate", "truncated")
    pieces = judged.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(
        F.min("place").alias("place"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))), lambda x: x["code"]), "").alias("codes"),
        *(F.count(F.when(F.col("fault") == name, 1)).alias(name) for name in faults),
    )
    along = Window.partitionBy("conv_id").orderBy("place")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    pieces = stored(
        pieces.select(
            "*",
            (F.row_number().over(along) - 1).cast("long").alias("part"),
            F.coalesce(F.sum(F.length("codes")).over(earlier), F.lit(0)).alias("number"),
            F.concat(F.coalesce(F.lag(F.right("codes", F.lit(1))).over(along), F.lit("")), "codes").alias("chain"),
        ),
        "pieces",
    )

    @F.pandas_udf(_WAYS)
    def solve(codes: pd.Series) -> pd.Series:
        return codes.map({piece: _solve([_EDITS[code] for code in piece]) for piece in codes.unique()})

    @F.pandas_udf(_WAYS)
    def join(parts: pd.Series) -> pd.Series:
        steps = lambda found: [{(x["before"], x["after"]): (x["cost"], x["audit"]) for x in part["ways"]} for part in found]
        return parts.map(lambda found: _solve(steps(found)))

    ways, step = stored(pieces.select("conv_id", "part", solve("codes").alias("ways")), "ways-0"), 0
    while ways.agg(F.max("part")).first()[0]:
        step += 1
        groups = ways.groupBy("conv_id", F.floor(F.col("part") / PIECE).alias("at")).agg(F.array_sort(F.collect_list(F.struct("part", "ways"))).alias("parts"))
        ways = stored(groups.select("conv_id", F.col("at").alias("part"), join("parts").alias("ways")), f"ways-{step}")

    complete = F.filter("ways", lambda x: (x["before"] == "-") & x["after"].isin(*ENDS))
    best = F.array_min(F.transform(complete, lambda x: F.struct(x["cost"].alias("cost"), x["audit"].alias("audit"))))
    repairs = ways.select("conv_id", best.alias("best")).select("conv_id", "best.*")

    plain = F.translate("chain", "SUAX1234", "suaxsuax")
    illegal = F.length("chain") - 1 - F.regexp_count(plain, F.lit("(?=su|ua|au)"))
    totals = pieces.groupBy("conv_id").agg(*(F.sum(name).alias(name) for name in faults), F.sum(illegal).cast("long").alias("illegal"))
    missing = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    gaps = ordered.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))
    report = gaps.join(totals, "conv_id").join(repairs, "conv_id").select("conv_id", "gaps", *faults, "illegal", "cost", "audit")

    id_type = ordered.schema["conv_id"].dataType.simpleString()
    edits = repairs.select("conv_id", "audit").mapInArrow(
        _edits, f"conv_id {id_type}, number long, position long, edit string, given string"
    )
    texts = (
        ordered.withColumn("piece", F.floor(F.col("place") / PIECE))
        .join(pieces.select("conv_id", "piece", F.col("place").alias("first"), F.col("number").alias("before")), ["conv_id", "piece"])
        .select("conv_id", (F.col("before") + F.col("place") - F.col("first")).alias("number"), "role", "text")
    )
    repaired = (
        edits.where("edit != 'D'")
        .join(texts, ["conv_id", "number"], "left")
        .select(
            "conv_id",
            "position",
            "edit",
            F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("given")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
    )
    return report, repaired
