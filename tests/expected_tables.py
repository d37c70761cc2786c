"""The cleaned payments and the summary worked out row by row in plain Python,
as the answer that the Spark jobs and the report statements are held against."""

from __future__ import annotations

import datetime
import os
import re
from decimal import ROUND_HALF_UP, Decimal
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq

PAYMENT = ["transaction_id", "timestamp", "customer_id", "amount", "txn_type", "payer_bank_id",
           "payee_bank_id", "device_id", "final_status", "final_stage_reached"]
T = pa.string()
PAYMENT_TYPES = [T, pa.timestamp("us"), T, pa.decimal128(12, 2), T, T, T, T, T, T]
CENT = Decimal("0.01")


def read(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def moment(text: str | None, separators: str = " ", fraction: str = "") -> datetime.datetime | None:
    """The time that a text gives, or None if it is none."""
    found = re.fullmatch(
        rf"(\d{{4}})-(\d\d?)-(\d\d?)[{separators}](\d\d?):(\d\d?):(\d\d?){fraction}", text or "", re.ASCII)
    if not found:
        return None
    numbers = [int(x) for x in found.groups()[:6]]
    micros = int((found[7] or ".0")[1:7].ljust(6, "0")) if fraction else 0
    try:
        return datetime.datetime(*numbers, micros)
    except ValueError:
        return None


def money(text: str | None) -> Decimal | None:
    """The amount in cents, or None unless a plain decimal that fits."""
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or ""):
        return None
    value = Decimal(text)
    if abs(value) >= 10**11:
        return None
    value = value.quantize(CENT, ROUND_HALF_UP)
    return value if abs(value) < 10**10 else None


def preferred(records: list[dict], is_unknown) -> list[dict]:
    """The best record of each payment: known payees first, then the smallest
    payee and the smallest other columns, missing values last."""
    best: dict = {}
    for r in records:
        last = lambda x: (x is None, x if x is not None else "")
        rest = [last(str(v) if v is not None else None) for k, v in r.items()
                if k not in ("transaction_id", "payee_bank_id")]
        payee = r["payee_bank_id"]
        rank = (payee is None or is_unknown(payee), last(payee), rest)
        if r["transaction_id"] not in best or rank < best[r["transaction_id"]][0]:
            best[r["transaction_id"]] = rank, r
    return [r for _, r in best.values()]


@lru_cache(maxsize=8)
def clean_payments(folder: str) -> pa.Table:
    valid = [r for r in read(folder, "transactions") if r["device_id"] is not None and money(r["amount"]) is not None]
    rows = [
        {**r, "timestamp": moment(r["timestamp"]), "amount": money(r["amount"]),
         "payee_bank_id": "Unknown" if r["payee_bank_id"] is None else r["payee_bank_id"]}
        for r in preferred(valid, lambda payee: payee.lower() == "unknown")]
    return pa.table({c: pa.array([r[c] for r in rows], t) for c, t in zip(PAYMENT, PAYMENT_TYPES)})


def lenient_payments(folder: str) -> list[tuple]:
    rows = []
    with_device = [r for r in read(folder, "transactions") if r["device_id"] is not None]
    for r in preferred(with_device, lambda payee: payee == "unknown"):
        amount = (r["amount"] or "").strip(" ")
        if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", amount, re.ASCII) and abs(float(amount)) != float("inf"):
            rows.append((r["transaction_id"], moment(r["timestamp"], " T", r"(\.\d+)?"), r["customer_id"],
                         float(amount), r["txn_type"], r["payer_bank_id"], r["payee_bank_id"] or "Unknown",
                         r["device_id"], r["final_status"], r["final_stage_reached"], r["loaded_at"]))
    return rows


@lru_cache(maxsize=8)
def summary(folder: str) -> pa.Table:
    """Every event of a clean payment with what the lookups say about it."""
    by = lambda table, key: {r[key]: r for r in read(folder, table) if r[key] is not None}
    devices, stages, errors = by("devices", "device_id"), by("funnel_stages", "stage_id"), by("error_codes", "error_code")
    banks = {k: r for k, r in by("banks", "bank_id").items() if not k.upper().endswith("_DUP")}
    payments = {r["transaction_id"]: r for r in clean_payments(folder).to_pylist()}
    names = ["transaction_id", "customer_id", "timestamp", "amount", "transaction_type", "payer_bank_id",
             "payee_bank_id", "device_id", "final_stage_reached", "os", "network_type", "stage_id", "stage_name",
             "stage_status", "error_code", "error_description", "error_category", "payer_bank_name",
             "payer_bank_tier", "payee_bank_name", "payee_bank_tier"]
    columns: dict[str, list] = {n: [] for n in names}
    for event in read(folder, "stage_events"):
        payment = payments.get(event["transaction_id"])
        if payment is None:
            continue
        code = event["error_code"] or "No Error"
        row = {**payment, **event, "transaction_type": payment["txn_type"], "error_code": code}
        for lookup, key, taken in (
                (devices, payment["device_id"], {"os": "os", "network_type": "network_type"}),
                (stages, event["stage_id"], {"stage_name": "stage_name"}),
                (errors, code, {"error_description": "error_description", "error_category": "error_category"}),
                (banks, payment["payer_bank_id"], {"bank_name": "payer_bank_name", "bank_tier": "payer_bank_tier"}),
                (banks, payment["payee_bank_id"], {"bank_name": "payee_bank_name", "bank_tier": "payee_bank_tier"})):
            found = lookup.get(key, {})
            row |= {to: found.get(of) for of, to in taken.items()}
        for n in names:
            columns[n].append(row[n])
    types = {"timestamp": pa.timestamp("us"), "amount": pa.decimal128(12, 2)}
    return pa.table({n: pa.array(v, types.get(n, T)) for n, v in columns.items()})
