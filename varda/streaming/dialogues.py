"""Dialogue routing on a stream of chat turns, with state per conversation.

Routing (folding, both tier readings) is plain SQL on the stream.  The dialogue
state machine needs memory across micro-batches, so ``applyInPandasWithState`` keeps,
per conversation, the dialogue state, the largest turn applied and the turn numbers
already seen.  Each call costs far more than a short conversation's turns, so it serves
all conversations of one of ``SLOTS`` slots, dealt by hash.  Deliveries are applied
in order of (received_at, turn); a delivery whose turn is not beyond the largest
applied turn is stale.  Each (conversation, turn) is reported once, at its first
delivery, however late it comes.  Conversations that get no delivery for ``idle_ms`` of
running time are forgotten, which keeps the state store bounded; the checkpoint makes a
restarted query resume exactly.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from varda.operators import routing as R
from varda.session import ship_package

OUTPUT_SCHEMA = "conv_id long, turn int, received_at timestamp, stale boolean, state string, tier string, intent string"
STATE_SCHEMA = "conversations string"
SLOTS = 8192  # part of the checkpoint: a stream that is resumed needs the same number


def _advance(idle_ms: int):
    def step(key, batches, group_state):
        if group_state.hasTimedOut:
            group_state.remove()
            return
        now = group_state.getCurrentProcessingTimeMs()
        known = json.loads(group_state.get[0]) if group_state.exists else {}
        known = {name: told for name, told in known.items() if now - told[3] < idle_ms}
        rows = [json.loads(r) for b in batches for r in b["delivery"]]
        out = []
        for r in sorted(rows, key=lambda r: ("at" not in r, r.get("at", 0), r["turn"])):
            turn, name = r["turn"], str(r.get("conv_id"))
            state, max_turn, seen, _ = known.get(name, ("opening", 0, [], now))
            known[name] = (state, max_turn, seen, now)
            if turn in seen:
                continue
            seen.append(turn)
            found = {"conv_id": r.get("conv_id"), "turn": turn, "at": r.get("at"), "stale": turn <= max_turn}
            out.append(found)
            if found["stale"]:
                continue
            known[name] = (state, turn, seen, now)
            found["state"] = state
            if state == "closed":
                continue
            reading = "opening" if state == "opening" else "followup"
            tier = found["tier"] = r.get(f"{reading}_tier")
            found["intent"] = r.get(f"{reading}_intent")
            state = "closed" if tier == "exit" else ("opening" if tier == "unknown" else "followup")
            known[name] = (state, turn, seen, now)
        group_state.update((json.dumps(known),))
        group_state.setTimeoutDuration(idle_ms)
        if out:
            yield pd.DataFrame({"routed": [json.dumps(r) for r in out]})

    return step


def dialogue_stream(turns: DataFrame, rules: list[R.Rule], idle_ms: int = 30 * 86_400_000) -> DataFrame:
    """Streaming frame of routed turns: one row per (conv_id, turn) at its first delivery."""
    ship_package(turns.sparkSession)
    # Dealt out before routing, which is most of the work, so that a few large files do not leave it to a few tasks.
    slot = F.pmod(F.xxhash64("conv_id"), F.lit(SLOTS)).alias("slot")
    dealt = turns.select(slot, "conv_id", "turn", "received_at", "text").repartition("slot")
    msgs = dealt.select("slot", "conv_id", "turn", "received_at", R.fold_text(F.col("text"), null_as_empty=True).alias("folded"))
    readings = ["opening_tier", "opening_intent", "followup_tier", "followup_intent"]
    # Each column of a call is converted on its own, which costs more than the work: a turn is one JSON text.
    delivery = F.to_json(F.struct("conv_id", "turn", F.unix_micros("received_at").alias("at"), *readings))
    routed = R.with_tier_readings(msgs, rules).select("slot", delivery.alias("delivery")).groupBy("slot").applyInPandasWithState(
        _advance(idle_ms), "routed string", STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout
    )
    told = routed.select(F.from_json("routed", "conv_id long, turn int, at long, stale boolean, state string, tier string, intent string").alias("r"))
    return told.select("r.conv_id", "r.turn", F.timestamp_micros("r.at").alias("received_at"), "r.stale", "r.state", "r.tier", "r.intent")


def run_dialogue_stream(spark: SparkSession, turns: DataFrame, rules: list[R.Rule], sink: str, checkpoint: str,
                        max_batches: int | None = None) -> DataFrame:
    """Runs the stream into a Parquet sink until the source is drained (or ``max_batches``
    micro-batches ran), stops it and returns the sink's rows.  Calling it again with
    the same checkpoint resumes where the previous run stopped."""
    # Idle timeouts ask for one more batch after every batch; without new data there must be
    # none, or a drained run never ends.  The query copies the setting when it starts.
    empty_batches = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(empty_batches)
    spark.conf.set(empty_batches, "false")
    try:
        query = (
            dialogue_stream(turns, rules)
            .writeStream.format("parquet")
            .option("path", sink)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(empty_batches, before)
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches):
            query.awaitTermination(0.5)
        query.stop()
    return spark.read.schema(OUTPUT_SCHEMA).parquet(sink)


def final_rows(sink_rows: DataFrame) -> DataFrame:
    """The reported rows in the shape of the batch replay: (conv_id, turn, stale, state, tier, intent)."""
    return sink_rows.select("conv_id", "turn", "stale", "state", "tier", "intent")
