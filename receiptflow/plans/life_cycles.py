"""Replaying the life of every receipt, request by request.

A receipt's status, its queue of unpaid advances, its open disputes and the contracts and release
orders that exist for it all depend on the requests before. They depend on no other receipt, so the
log falls apart into one life cycle per receipt. Rows are dealt out by receipt and sorted by seq; a
task reads them as a stream and keeps the state of one receipt at a time, however long its life.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, functions as F

from receiptflow.constants import SALEABLE_RECEIPT_STATUSES

#: The receipt statuses that a command needs, where it needs any.
NEEDS = {"advance": ("active",), "sell": SALEABLE_RECEIPT_STATUSES, "order_release": ("sold",)}
BECOMES = {"advance": "advance_active", "sell": "pending_sale", "settle": "sold", "confirm_release": "released",
           "dispute": "disputed"}
#: Commands that make an object with a life of its own, and those that close one for good.
MAKES = ("sell", "order_release")
CLOSES = ("settle", "confirm_release", "resolve")

STEPS = "life string, seq long, kind string, request_id string, object_id string, is_open boolean"
FATES = ("life string, kind string, request_id string, reason string, status_before string, status_after string, "
         "repaid_advance_id string, advance_active boolean, open_dispute boolean")


class Life:
    """State of one receipt between two requests."""

    def __init__(self) -> None:
        self.status: str | None = None
        self.advances: deque[str] = deque()
        self.disputes = 0
        self.never_made: set[str] = set()
        self.closed: set[str] = set()

    def apply(self, kind: str, object_id: str | None, is_open: bool | None) -> tuple[str | None, str | None]:
        """Take one step; returns why the request fails, if it does, and the advance it repays."""
        if kind in NEEDS and self.status not in NEEDS[kind]:
            if kind in MAKES:
                self.never_made.add(object_id)
            return "guard_failed", None
        if kind in CLOSES:
            if object_id in self.never_made:
                return "unknown_target", None
            if not is_open or object_id in self.closed:
                return "guard_failed", None
            self.closed.add(object_id)
        if kind == "status":
            self.status = object_id
        elif kind in ("queued", "advance"):
            self.advances.append(object_id)
        elif kind in ("disputed", "dispute"):
            self.disputes += 1
        elif kind == "resolve":
            self.disputes -= 1
            if self.status == "disputed":
                self.status = "active"
        self.status = BECOMES.get(kind, self.status)
        return None, self.advances.popleft() if kind == "settle" and self.advances else None


def replay(steps: DataFrame) -> DataFrame:
    """What becomes of every step, in order of seq within each `life` (a receipt id).

    Kinds are the commands that passed all checks which do not depend on other requests, `scan`,
    and the state before the log: `status` (object_id holds it), `queued` (an active advance) and
    `disputed` (an open dispute). For settle, confirm_release and resolve `is_open` says whether the
    object was still open before the log, or is made by it. A last row of kind `end` has each
    life's final status."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        names = [f.split()[0] for f in FATES.split(", ")]
        kinds = [pa.bool_() if f.endswith("boolean") else pa.string() for f in FATES.split(", ")]
        now, life = None, None

        def fate(*row) -> None:
            for column, value in zip(out, row):
                column.append(value)

        for batch in batches:
            out = [[] for _ in names]
            for key, _, kind, request_id, object_id, is_open in zip(*(c.to_pylist() for c in batch.columns)):
                if life is None or key != now:
                    if life is not None:
                        fate(now, "end", None, None, None, life.status, None, None, None)
                    now, life = key, Life()
                before = life.status
                reason, repaid = life.apply(kind, object_id, is_open)
                if request_id is not None:
                    fate(key, kind, request_id, reason, before, life.status, repaid, bool(life.advances), life.disputes > 0)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], names=names)
        if life is not None:
            out = [[] for _ in names]
            fate(now, "end", None, None, None, life.status, None, None, None)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], names=names)

    order = ["life", "seq", "request_id", "object_id"]
    return steps.select(*[f.split()[0] for f in STEPS.split(", ")]).repartition("life").sortWithinPartitions(*order) \
        .mapInArrow(run, FATES)


def steps_of(df: DataFrame, kind: str, life: str, object_id: str | Column, is_open: Column | None = None) -> DataFrame:
    """Rows of one kind as steps. Without a receipt the object has a life of its own."""
    named = F.col(object_id) if isinstance(object_id, str) else object_id
    request = F.col("request_id") if "request_id" in df.columns else F.lit(None).cast("string")
    return df.select(F.coalesce(F.col(life), named).alias("life"), "seq", F.lit(kind).alias("kind"), request.alias("request_id"),
                     named.alias("object_id"), (F.lit(None).cast("boolean") if is_open is None else is_open).alias("is_open"))
