"""Predefined retention policies for a 27-table payments database."""

from __future__ import annotations

from ebbtide.plans.policy import Link, LinkKind, Policy, Table

# Payment table hierarchy: maps (parent table, join key) to the child tables that expiry cascades to.
_PAYMENT_TREE = {
    ("bulk_payment", "bulk_payment_id"): (
        "payment",
        "payment_audit",
        "bulk_payment_additional_info",
        "bulk_signature",
        "mandatory_signers",
        "oidc_request_token",
        "transmission_execution_audit",
        "notification_execution",
        "import_audit",
        "transmission_execution",
        "transmission_exception",
        "workflow_execution_opt",
    ),
    ("payment", "payment_id"): (
        "payment_audit",
        "workflow_execution",
        "bulkpayment_exception",
        "invoice",
        "payment_additional_info",
    ),
    ("import_audit", "import_audit_id"): ("import_audit_messages",),
    ("workflow_execution_opt", "execution_id"): ("approbation_execution_opt",),
    ("workflow_execution", "execution_id"): ("approbation_execution",),
    ("invoice", "invoice_id"): ("invoice_additional_info",),
}

# Cross-branch foreign keys, as (child, parent). They affect purge order but do not cascade expiry.
_EXTRA_FOREIGN_KEYS = (
    ("transmission_execution_audit", "import_audit"),
    ("transmission_execution_audit", "transmission_execution"),
    ("notification_execution", "import_audit"),
    ("notification_execution", "transmission_execution"),
    ("transmission_execution", "transmission_exception"),
)

_CHILD_TABLE_OPTIONS = {
    "payment": {"unique_keys": ("payment_id", ("bulk_payment_id", "payment_ref"))},
    "transmission_execution_audit": {"payloads": "message"},
}

_TREE_LINKS = tuple(
    Link(child, parent, key)
    for (parent, key), children in _PAYMENT_TREE.items()
    for child in children
)

PAYMENTS_POLICY = Policy(
    owner="PAYAPP",
    payload_names=(
        "detail",
        "content",
        "signature",
        "file_content",
        "breakdown_content",
    ),
    optional_columns=(
        *(f"{child}.{parent}_id" for child, parent in _EXTRA_FOREIGN_KEYS),
        "transmission_execution.transmission_execution_id",
        "transmission_exception.transmission_exception_id",
        "transmission_execution_audit.message",
        "payment.payment_ref",
        "directory_dispatching.directory_dispatching_id",
    ),
    tables=(
        Table(
            "bulk_payment",
            "PAYMENTS",
            date_column="value_date",
            unique_keys="bulk_payment_id",
        ),
        *(
            Table(name, "PAYMENTS", **_CHILD_TABLE_OPTIONS.get(name, {}))
            for name in dict.fromkeys(link.child for link in _TREE_LINKS)
        ),
        Table("file_integration", "PAYMENTS", "FILE_INTEGRATION", "integration_date"),
        Table(
            "audit_trail",
            "LOGS",
            "AUDIT_LOGS",
            "audit_timestamp",
            unique_keys="audit_id",
        ),
        Table("audit_archive", "LOGS", "AUDIT_LOGS", unique_keys="audit_archive_id"),
        Table("spec_trt_log", "LOGS", "TECH_LOGS", "dtlog", owner="OP"),
        Table(
            "file_dispatching",
            "BANK_STATEMENTS",
            date_column="date_reception",
            needs_child=True,
            unique_keys="file_dispatching_id",
        ),
        Table(
            "directory_dispatching",
            "BANK_STATEMENTS",
            unique_keys="directory_dispatching_id",
        ),
    ),
    links=(
        *_TREE_LINKS,
        *(
            Link(child, parent, f"{parent}_id", kind=LinkKind.CHECK_ONLY)
            for child, parent in _EXTRA_FOREIGN_KEYS
        ),
        Link(
            "audit_trail",
            "audit_archive",
            "audit_archive_id",
            kind=LinkKind.ANY_REFERRER,
        ),
        Link("directory_dispatching", "file_dispatching", "file_dispatching_id"),
    ),
)

# The nine core tables, for installations without the optional payment tables.
CORE_POLICY = PAYMENTS_POLICY.only(
    (
        "bulk_payment",
        "payment",
        "payment_audit",
        "file_integration",
        "audit_trail",
        "audit_archive",
        "spec_trt_log",
        "file_dispatching",
        "directory_dispatching",
    )
)
