"""Domain constants of the seven-stage digital-payment funnel.

The stage ids, their report labels, the error categories and the
improvement sectors are the vocabulary every report uses; they live here
once so the operators stay generic over any staged process.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Funnel stages in order, and the short label each stage carries in reports.
STAGE_IDS = ("STG1", "STG2", "STG3", "STG4", "STG5", "STG6", "STG7")
STAGE_LABELS = (
    "Login",
    "Payee Validation",
    "PIN Authentication",
    "NPCI Routing",
    "Bank Processing",
    "Beneficiary Credit",
    "Completed",
)

FAILED = "FAILED"
NO_ERROR = "No Error"
UNKNOWN_ERROR = "UNKNOWN"
UNKNOWN_PAYEE = "Unknown"

# Error categories and their display labels.
BUSINESS_DECLINE = "BUSINESS_DECLINE"
TECHNICAL_DECLINE = "TECHNICAL_DECLINE"
DEEMED_APPROVED = "DEEMED_APPROVED"
CATEGORY_LABELS = {
    BUSINESS_DECLINE: "Business Decline",
    TECHNICAL_DECLINE: "Technical Decline",
    DEEMED_APPROVED: "Deemed Approved",
}

# Improvement sectors: a failure reason maps to a sector first; otherwise its
# category does (a NULL category means the cause was never mapped).
SECTOR_BY_REASON = {
    "Customer cancelled the payment": "User Experience and Transaction Flow",
    "Incorrect PIN entered": "PIN Authentication Experience",
    "Remitter bank host timed out": "Bank Infrastructure Reliability",
    "App stopped responding; session expired": "App Stability and Session Management",
    "Remitter bank identifier in wrong format": "Bank Data Validation",
    "Network connection lost": "Network Reliability",
}
SECTOR_BY_CATEGORY = {DEEMED_APPROVED: "Reversal and Confirmation Handling"}
SECTOR_FOR_UNMAPPED = "Error Mapping and Data Quality"

# Stage whose failures measure issuing-bank reliability.
BANK_PROCESSING_STAGE = "STG5"
# Why a payment fails there when the bank does not answer in time.
BANK_TIMEOUT_REASON = "Remitter bank host timed out"
# Stage whose failures measure receiving-bank reliability.
BENEFICIARY_CREDIT_STAGE = "STG6"

# Maximum text length of each summary column, by column name.
SUMMARY_TEXT_LIMITS = {
    "transaction_id": 30,
    "customer_id": 30,
    "transaction_type": 20,
    "payer_bank_id": 30,
    "payee_bank_id": 30,
    "device_id": 30,
    "final_stage_reached": 10,
    "os": 50,
    "network_type": 30,
    "stage_id": 10,
    "stage_name": 100,
    "stage_status": 20,
    "error_code": 10,
    "error_description": 255,
    "error_category": 50,
    "payer_bank_name": 100,
    "payer_bank_tier": 20,
    "payee_bank_name": 100,
    "payee_bank_tier": 20,
}

SUMMARY_KEY = ("transaction_id", "stage_id")

SUMMARY_COLUMNS = (
    "transaction_id",
    "customer_id",
    "timestamp",
    "amount",
    "transaction_type",
    "payer_bank_id",
    "payee_bank_id",
    "device_id",
    "final_stage_reached",
    "os",
    "network_type",
    "stage_id",
    "stage_name",
    "stage_status",
    "error_code",
    "error_description",
    "error_category",
    "payer_bank_name",
    "payer_bank_tier",
    "payee_bank_name",
    "payee_bank_tier",
)

RAW_TRANSACTION_COLUMNS = (
    "transaction_id",
    "timestamp",
    "customer_id",
    "amount",
    "txn_type",
    "payer_bank_id",
    "payee_bank_id",
    "device_id",
    "final_status",
    "final_stage_reached",
    "loaded_at",
)

# Key columns of each raw table, for duplicate-key audits.
TABLE_KEYS = {
    "transactions": ("transaction_id",),
    "stage_events": ("transaction_id", "stage_id"),
    "banks": ("bank_id",),
    "devices": ("device_id",),
    "funnel_stages": ("stage_id",),
    "error_codes": ("error_code",),
    "daily_bank_summary": ("summary_date", "bank_id"),
}

SOURCE_TABLES = tuple(TABLE_KEYS)


@dataclass(frozen=True)
class FunnelSpec:
    """Which stages form the funnel and how a failure is recorded."""

    stage_ids: tuple[str, ...] = STAGE_IDS
    stage_labels: tuple[str, ...] = STAGE_LABELS
    failed_value: str = FAILED
    id_col: str = "transaction_id"
    stage_col: str = "stage_id"
    status_col: str = "stage_status"
    categories: tuple[str, ...] = field(
        default=(BUSINESS_DECLINE, TECHNICAL_DECLINE, DEEMED_APPROVED)
    )

    @property
    def last_stage(self) -> str:
        return self.stage_ids[-1]


DEFAULT_SPEC = FunnelSpec()
