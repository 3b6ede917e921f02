"""Keeping the merchant registry up to date from saved portal pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.tax_ids import normalize_tax_id
from cardledger.operators.registry import registry_by_tax_id
from cardledger.session import new_run_id, new_work_dir
from cardledger.sinks import completed_runs, persist_table, read_latest_snapshot, write_snapshot
from cardledger.sources.tables import read_table

# Registry attributes that the pages hold, and their names on the pages.
ATTRIBUTES = {
    "name": "name", "status": "status", "phone": "phone", "trade_name": "fantasia", "activity": "ramo_atividade", "cep": "cep",
    "street": "endereco", "address_number": "numero", "address_complement": "complemento", "neighborhood": "bairro", "city": "cidade",
    "state": "uf", "bank": "banco", "bank_branch": "agencia", "account_number": "conta", "account_dv": "conta_dv", "account_type": "tipo_conta",
}


def _text(value: F.Column) -> F.Column:
    """Trimmed; null if blank."""
    return F.nullif(F.trim(value), F.lit(""))


def refreshed(registry: DataFrame, found: DataFrame) -> DataFrame:
    """Every merchant of either side as ``tax_id``, ``old`` and ``new`` (structs of its columns) and
    ``new_merchant``.  A value that the pages lack keeps the stored one."""
    old = registry.select("tax_id", F.struct(*[c for c in registry.columns if c != "tax_id"]).alias("old"))
    pages = found.select("tax_id", F.struct(*ATTRIBUTES).alias("page"))
    both = old.join(pages, "tax_id", "full")
    new = F.struct(*[F.coalesce(F.when(_text(F.col(f"old.{c}")).eqNullSafe(F.col(f"page.{c}")), F.col(f"old.{c}")), F.col(f"page.{c}"), F.col(f"old.{c}")).alias(c)
                     if c in ATTRIBUTES else F.col(f"old.{c}").alias(c) for c in registry.columns if c != "tax_id"])
    return both.select("tax_id", "old", new.alias("new"), F.col("old").isNull().alias("new_merchant"))


def changed_attributes(merchants: DataFrame) -> DataFrame:
    """``(tax_id, attribute, old_value, new_value, new_merchant)`` for every value that :func:`refreshed` changed."""
    values = F.array(*[F.struct(F.lit(c).alias("attribute"), _text(F.col(f"old.{c}")).alias("old_value"), _text(F.col(f"new.{c}")).alias("new_value")) for c in ATTRIBUTES])
    rows = merchants.select("tax_id", F.explode(values).alias("v"), "new_merchant").select("tax_id", "v.*", "new_merchant")
    return rows.filter("new_value is not null and not (old_value <=> new_value)")
