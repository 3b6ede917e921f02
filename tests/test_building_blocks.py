"""Readers and generic operators on small inputs written here."""

from __future__ import annotations

import json
import os

import pytest

from cardledger.operators.filters import coerce_types, conform, exclude_matching, sort_report, top_values
from cardledger.operators.registry import backfill_names
from cardledger.sources import portal
from cardledger.sources.portal import folder_manifest, scan_array_batches, scan_portal_exports

# Made-up portal export rows for the test.
EXPORT = """PDV;Data e hora;Tipo;Valor;Numero Parcelas;Status;Bandeira;NSU;NSU HOST;Cartao;Cod. Retorno;Id;Forma Captura;Elegivel Antecipacao
1;01/03/2025 09:00:00;Credito a vista;10,50;0;Aprovada;VISA;000001;;0000000000;00;101;Chip;1
1;03/03/2025 12:00:00;Pix;5,00;;Aprovada;;000004;;;00;104;;0
"""


def test_portal_exports_take_merchant_from_file_name(spark, tmp_dir):
    name = "000000123-45_Loja Açaí Exemplo_01-03-2025.csv"
    with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as fh:
        fh.write(EXPORT)
    rows = scan_portal_exports(spark, tmp_dir).collect()
    assert {r.source_file for r in rows} == {name}
    assert {(r.file_tax_id, r.file_name) for r in rows} == {("000000123-45", "Loja Açaí Exemplo")}
    assert sorted(r.amount_text for r in rows) == ["10,50", "5,00"]


def test_small_and_large_exports_are_read_alike(spark, tmp_dir, monkeypatch):
    header = EXPORT.splitlines()[0]
    # Made up for the test, with faults on purpose: odd line ends, quotes, blank lines, missing and extra fields, bytes that are not text.
    for name, text in {
        "1_a b+%_x.csv": f'{header}\r\n1;2;"q;x";4\r\n\r\n  \t\r\n a ;b ;;;;;;;;;;;;14;15\r\n"";"a""b";c"d;\\"x\r\n',
        "2_b_x.csv": f"\ufeff\n \n{header.upper()}\r1;2\r3;4", "3_c_x.csv": "", "4_d_x.csv": header, "5_e_x.csv": "\n\n",
        "6_f_x.csv": header.encode() + b'\n\xc3\n\xff;\xe9a;"open\n;x\n;;;;;;;;;;;;;\n', "7_g_x.txt": "1;2",
    }.items():
        with open(os.path.join(tmp_dir, name), "wb") as fh:
            fh.write(text if isinstance(text, bytes) else text.encode())
    read = {}
    for limit in (portal.SMALL_EXPORT_BYTES, -1):
        monkeypatch.setattr(portal, "SMALL_EXPORT_BYTES", limit)
        read[limit] = sorted(repr(r) for r in scan_portal_exports(spark, tmp_dir).collect())
    small, large = read.values()
    assert small == large and len(small) == 9


def test_a_small_export_with_reordered_columns_fails(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "1_a_x.csv"), "w", encoding="utf-8") as fh:
        fh.write(EXPORT.replace("PDV;Data e hora", "Data e hora;PDV"))
    with pytest.raises(Exception, match="not the header of a portal export"):
        scan_portal_exports(spark, tmp_dir).select("sale_id").collect()


def test_array_batches_give_one_row_per_terminal(spark, tmp_dir):
    from cardledger.schemas import TERMINAL_FIELDS

    full = {f: [f"{f}-a", f"{f}-b"] for f in TERMINAL_FIELDS}
    empty = {f: [] for f in TERMINAL_FIELDS}
    with open(os.path.join(tmp_dir, "batches.json"), "w") as fh:
        json.dump([dict(batch_id=1, **full), dict(batch_id=2, **empty)], fh)
    rows = scan_array_batches(spark, tmp_dir).collect()
    assert sorted((r.batch_id, r.position, r.equipment_id) for r in rows) == [(1, 0, "equipment_id-a"), (1, 1, "equipment_id-b")]


def test_manifest_lists_without_reading(spark, tmp_dir):
    for n in ("A.TXT", "b.txt", "leia-me.txt", "c.pdf"):
        with open(os.path.join(tmp_dir, n), "w") as fh:
            fh.write("x")
    got = sorted(r.filename for r in folder_manifest(spark, tmp_dir, exclude_prefix="leia-me").collect())
    assert got == ["A.TXT", "b.txt"]


def test_filters_and_shaping(spark):
    df = spark.createDataFrame([("Erro de leitura", "1"), ("erro", "x"), (None, None)], "note string, n string")
    assert exclude_matching(df, "note", "Erro").count() == 2
    shaped = conform(df, {"count": "n", "first": 0, "missing": None})
    assert shaped.columns == ["count", "first", "missing"]
    typed = coerce_types(shaped, {"count": "int"}, {"count": 0})
    assert sorted(r["count"] for r in typed.collect()) == [0, 0, 1]
    repeated = df.unionByName(df.filter("note = 'erro'"))
    assert [(r["value"], r["rows"]) for r in top_values(repeated, "note", 1).collect()] == [("erro", 2)]
    assert sort_report(df, ["note"]).collect()[-1].note is None


def test_backfill_names_first_or_last(spark):
    txns = spark.createDataFrame([("000.000.001-00", None), ("000.000.001-00", "kept")], "tax_id string, name string")
    reg = spark.createDataFrame([("100", "FIRST", "f", 0), ("00000000100", "LAST", "f", 1)],
                                "tax_id string, name string, _file string, _row long")
    first = sorted(r.name for r in backfill_names(txns, reg).collect())
    last = sorted(r.name for r in backfill_names(txns, reg, pick="last").collect())
    assert first == ["FIRST", "kept"] and last == ["LAST", "kept"]


def _write_bytes(folder: str, name: str, data: bytes) -> None:
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)
