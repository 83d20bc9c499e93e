import pytest
from tests_support import assert_same, duck
from gateflow.plans import signoffs as S
from gateflow.sources.tables import read_table

ORACLES = [
    ("item_history", S.item_history_job, S.ITEM_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, odd_dir, sf_mid, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


def test_csv_export_folder_reads_like_the_table(spark, odd_dir, tmp_path):
    import csv

    from gateflow.schemas import EXPORT_TEXT_FIELDS
    from gateflow.sources.tables import scan_export_csv

    rows = read_table(spark, odd_dir, "export_rows").orderBy("file_name", "line_no").collect()
    files = {}
    for r in rows:
        files.setdefault(r.file_name, []).append(r)
    for name, rs in files.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh)
            w.writerow(EXPORT_TEXT_FIELDS)
            for r in rs:
                w.writerow(["" if r[c] is None else r[c] for c in EXPORT_TEXT_FIELDS])
    got = scan_export_csv(spark, str(tmp_path))
    by_key = {(r.file_name, r.line_no): r for r in got.collect()}
    assert len(by_key) == len(rows)
    for r in rows:
        g = by_key[(r.file_name, r.line_no)]
        assert all((g[c] or "") == (r[c] or "") for c in EXPORT_TEXT_FIELDS)


def test_exports_are_read_by_header_in_any_order(spark, tmp_path):
    from gateflow.sources.tables import scan_export_csv

    # Made-up export files with quotes, line ends and outer spaces in their cells.
    (tmp_path / "a.csv").write_text(
        'Obra,Centro de custo,Extra,Id Programação,Produto\n" North ",CC-1,x,12,"Mesa 40"" larga, lisa\nclara"\n', encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text("Produto,Id Programação,Centro de custo\nBanco,7,CC-2\nMesa,8,CC-2\n", encoding="utf-8")
    rows = scan_export_csv(spark, str(tmp_path)).orderBy("file_name", "line_no").collect()
    got = [(r.file_name, r.line_no, r.cost_centre, r.schedule_id, r.site, r.product, r.manager) for r in rows]
    assert got == [
        ("a.csv", 1, "CC-1", "12", " North ", 'Mesa 40" larga, lisa\nclara', None),
        ("b.csv", 1, "CC-2", "7", None, "Banco", None),
        ("b.csv", 2, "CC-2", "8", None, "Mesa", None),
    ]


def test_exports_with_many_columns_come_back_exactly(spark, tmp_path):
    import csv
    import random

    from gateflow.schemas import EXPORT_HEADERS, EXPORT_TEXT_FIELDS
    from gateflow.sources.tables import scan_export_csv

    # Made-up cells that a careless reader would change.
    odd = ["007", "12.0", " x ", "a,b", 'say ""', '"', "\\", "\\\"", "a\nb", "a\r\nb", "\n", "\t", "\u00a0é🙂", "#x", "null", "NaN", "-", "'", "", None]
    rng, want = random.Random(2), {}
    for i in range(4):
        columns = [f"extra {n}" for n in range(30 * i)] + [*EXPORT_HEADERS.values()]
        rng.shuffle(columns)
        with open(tmp_path / f"export {i}+1%.csv", "w", newline="", encoding="utf-8-sig" if i % 2 else "utf-8") as f:
            out = csv.DictWriter(f, columns)
            out.writeheader()
            for n in range(1, 30):
                row = {c: rng.choice(odd) for c in columns}
                out.writerow(row)
                want[f"export {i}+1%.csv", n] = tuple(row[EXPORT_HEADERS[c]] or None for c in EXPORT_TEXT_FIELDS)
    got = {(r.file_name, r.line_no): tuple(r[c] for c in EXPORT_TEXT_FIELDS) for r in scan_export_csv(spark, str(tmp_path)).collect()}
    assert got == want
