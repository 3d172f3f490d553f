"""Building small made-up leg tables for scenario tests (hashes and addresses are placeholders)."""

from __future__ import annotations

import datetime as dt

from legtrace.schemas import LEG_COLUMNS, LEG_SCHEMA


def leg(tx, *, vendor="qlue", model="utxo", chain="bitcoin", time="2025-01-01 00:00:00", label=None, src=None, src_label=None,
        dst=None, dst_label=None, direction=None, asset="BTC", value=1.0, usd=None, source_file="f.csv"):
    t = dt.datetime.fromisoformat(time) if time else None
    row = {
        "vendor": vendor, "tx_model": model, "source_file": source_file, "blockchain": chain, "time": t, "tx": tx,
        "tx_label": label, "source_address": src, "source_label": src_label, "source_group": None,
        "source_group_description": None, "destination_address": dst, "destination_label": dst_label,
        "destination_group": None, "destination_group_description": None, "direction": direction, "asset": asset,
        "value": value, "usd": usd,
    }
    return tuple(row[c] for c in LEG_COLUMNS)


def legs_frame(spark, rows):
    return spark.createDataFrame(rows, LEG_SCHEMA)
