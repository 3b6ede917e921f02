"""Declared layouts and column orders of the entities.

Every raw input is read as text and converted explicitly; the schemas below
fix the shape of what the jobs publish.
"""

from __future__ import annotations

# Fixed-width settlement record: (field, 1-based start, width).  A record is
# 489 characters; position 437 belongs to no field.
SETTLEMENT_LAYOUT = (
    ("record_type", 1, 1),
    ("sequence_no", 2, 6),
    ("tax_id", 8, 14),
    ("txn_id", 22, 12),
    ("txn_date", 34, 8),
    ("txn_time", 42, 6),
    ("method_code", 48, 1),
    ("brand_code", 49, 2),
    ("gross", 51, 10),
    ("admin_fee", 61, 10),
    ("advance_fee", 71, 10),
    ("net", 81, 10),
    ("instalments", 91, 2),
    ("instalment_no", 93, 2),
    ("instalment_gross", 95, 10),
    ("instalment_admin_fee", 105, 10),
    ("instalment_advance_fee", 115, 10),
    ("instalment_net", 125, 10),
    ("posting_date", 135, 8),
    ("posting_type", 143, 1),
    ("original_txn_id", 144, 12),
    ("adjustment_type", 156, 1),
    ("iof_tax", 157, 10),
    ("original_posting_date", 167, 8),
    ("advance_simulation_code", 175, 10),
    ("reserved", 185, 3),
    ("origin", 188, 1),
    ("ecommerce_txn_id", 189, 36),
    ("merchant_order_id", 225, 40),
    ("ecommerce_return_code", 265, 7),
    ("parent_tax_id", 272, 14),
    ("filler", 286, 12),
    ("partner_tax_id", 298, 14),
    ("bank", 312, 3),
    ("branch", 315, 5),
    ("account", 320, 12),
    ("mdr_rate", 332, 4),
    ("advance_rate", 336, 4),
    ("txn_type_2", 340, 3),
    ("authorization", 343, 12),
    ("host_nsu", 355, 32),
    ("recurrence", 387, 10),
    ("project_id", 397, 4),
    ("pix_ref", 401, 36),
    ("pos_nsu", 438, 6),
    ("pos", 444, 6),
    ("linked_document", 450, 40),
)

# Record types that carry a sale; 0 is a header and 9 a trailer.
RECORD_TYPES = ("1", "5")

# The canonical transaction, shared by every feed.
TRANSACTION_COLUMNS = ("date", "brand", "amount", "tax_id", "name", "method", "instalments", "txn_id")

TRANSACTION_SCHEMA = (
    "date date, brand string, amount decimal(18,2), tax_id string, name string, "
    "method string, instalments int, txn_id string"
)

# Merchant attributes the ledger takes from the registry: (ledger, registry).
LEDGER_ATTRIBUTES = (
    ("state", "state"),
    ("trade_name", "trade_name"),
    ("activity", "activity"),
    ("cep", "cep"),
    ("phone", "phone"),
    ("email", "email"),
    ("city", "city"),
    ("street", "street"),
    ("merchant_status", "status"),
    ("bank", "bank"),
    ("bank_branch", "bank_branch"),
    ("account_dv", "account_dv"),
    ("account_type", "account_type"),
)

LEDGER_COLUMNS = (
    "tax_id", "amount", "date", "method", "instalments", "brand", "name",
    "state", "trade_name", "activity", "cep", "phone", "email", "city", "street",
    "merchant_status", "bank", "bank_branch", "account_dv", "account_type", "txn_id",
)

SETTLEMENT_DETAIL_COLUMNS = (
    "source_file", "line_no", "record_type", "txn_id", "tax_id", "date", "time", "method", "brand",
    "gross", "admin_fee", "net", "instalments", "instalment_no", "posting_date",
)

SETTLEMENT_DETAIL_SCHEMA = (
    "source_file string, line_no int, record_type string, txn_id string, tax_id string, date date, "
    "time string, method string, brand string, gross decimal(18,2), admin_fee decimal(18,2), "
    "net decimal(18,2), instalments int, instalment_no int, posting_date date"
)

# Columns of a portal sales export, in export order, without the file name.
PORTAL_COLUMNS = (
    "pdv", "date_time", "method_text", "amount_text", "instalments_text", "status", "brand",
    "nsu", "nsu_host", "card", "return_code", "sale_id", "capture_mode", "advance_eligible",
)

# Portuguese headers of a portal export, in export order.
PORTAL_HEADERS = (
    "PDV", "Data e hora", "Tipo", "Valor", "Numero Parcelas", "Status", "Bandeira", "NSU",
    "NSU HOST", "Cartao", "Cod. Retorno", "Id", "Forma Captura", "Elegivel Antecipacao",
)

# The sixteen parallel arrays of a terminal scrape batch.
TERMINAL_FIELDS = (
    "cpf_cnpj", "name", "phone", "email", "fantasy_name", "branch_of_activity", "cep",
    "street_name", "address_number", "address_complement", "neighborhood_name", "city_name",
    "state_name", "status", "equipment_id", "pdv",
)
