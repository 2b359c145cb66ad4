"""Business constants of the receipt workflow. Jobs take them as parameters with these defaults."""

from __future__ import annotations

# The platform entity: provider of in-house advances and payee of buyer payments.
PLATFORM_ENTITY_ID = "E-PLAT-001"

# Price per litre used when no reference price matches a lot's product and owner region.
FALLBACK_XOF_PER_LITER = 500

# Shelf life in hours by product type, counted from intake.
SHELF_LIFE_HOURS = {"raw_milk": 48, "yogurt": 240, "butter": 720, "ghee": 2160, "cheese": 1440}

# Input enumerations and defaults of the command forms.
PRODUCT_TYPES = ("raw_milk", "yogurt", "butter", "ghee", "cheese")
TANK_MODELS = ("rental", "rent_to_own", "pay_per_liter")
ANTIBIOTIC_RESULTS = ("pass", "fail", "not_tested")
QUALITY_GRADES = ("A", "B", "C")
PAYMENT_TERMS = ("mobile_money_instant", "mobile_money_T+1", "cash_on_delivery")
PAYMENT_METHODS = ("orange_money", "moov_money", "wave", "bank_transfer")
DISPUTE_TYPES = ("quality", "spoilage", "payment_delay", "grading", "custody")

# Roles allowed to issue each command; None means any known account.
COMMAND_ROLES: dict[str, tuple[str, ...] | None] = {
    "scan": None,
    "sell": None,
    "settle": None,
    "order_release": None,
    "dispute": None,
    "assign_tank": ("owner", "platform", "admin"),
    "intake": ("custodian", "platform"),
    "issue": ("platform", "government"),
    "advance": ("platform", "owner"),
    "confirm_release": ("custodian", "platform"),
    "resolve": ("platform", "government"),
}

# Id prefixes of the records that commands create; settle creates a payment and its provider reference.
ID_PREFIXES: dict[str, tuple[str, ...]] = {
    "intake": ("LOT",),
    "issue": ("DWR",),
    "advance": ("ADV",),
    "sell": ("SC",),
    "settle": ("PAY", "MM"),
    "order_release": ("RO",),
    "dispute": ("DSP",),
}

# Receipt statuses counted as open collateral (not yet sold, released or disputed).
OPEN_RECEIPT_STATUSES = ("active", "advance_active", "pending_sale")
SALEABLE_RECEIPT_STATUSES = ("active", "advance_active")

# Advance defaults and limits.
DEFAULT_LTV = "0.70"
SUGGESTED_SHARE = "0.8"
DEFAULT_FEE_PCT = "0.05"
DEFAULT_TENOR_DAYS = 7

# Score bands: Green from 85, Amber from 60, otherwise Red.
GREEN_FROM = 85
AMBER_FROM = 60

# Moment at which registry checks are made when a job is given none.
DEFAULT_AS_OF = "2025-07-01T00:00:00Z"
