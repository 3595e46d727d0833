import datetime

from tessera.plans.identity import reload_links
from tessera.sources.files import read_edge_list, write_rows

SCHEMA = "src long, dst long, weight double, edge_ts timestamp_ntz, source string, type_pair string, day string"
#: Texts made up to be hard to keep: separators, quotes, line breaks, outer blanks, escapes.
TEXTS = ["", None, " a ", "\t", "a\tb", "a,b", '"', 'a"b', '""', "\\", "\\N", "\\t", "\\\\n", "a\nb", "a\r\nb", "\r", "\n", "名前 é",
         "a\\", '\\"', ",", "#x", "null"]


def test_typed_rows_survive_every_format(spark, tmp_path):
    ts = datetime.datetime(2026, 3, 5, 1, 2, 3, 45)
    rows = [(i, None if i % 5 == 0 else -(1 << 62) + i, 0.1 * i, ts if i % 3 else None, t, TEXTS[-i], t)
            for i, t in enumerate(TEXTS)]
    links = spark.createDataFrame(rows, SCHEMA)
    damaged = {"tsv": "x\t1", "csv": "x,1,0.0,,login,11-18,", "json": '{"src":"x"}'}
    for kind, line in damaged.items():
        write_rows(links, str(tmp_path / kind), kind)
        (tmp_path / kind / "part-damaged.txt").write_text(line + "\n")
    got = reload_links(spark, str(tmp_path), links.schema).collect()
    for kind in damaged:
        own = sorted(tuple(r)[1:] for r in got if r.format == kind)
        assert own == rows, (kind, [(a, b) for a, b in zip(own, rows) if a != b])
    rejects = {r.format: r.raw.strip("\n") for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert rejects == damaged


def test_edge_list_skips_comments(spark, tmp_path):
    (tmp_path / "links.txt").write_text("# made for this test\n1 2\n\n3\t 4\n  # more\n5 x\n")
    assert sorted(map(tuple, read_edge_list(spark, str(tmp_path)).collect()), key=str) == [(1, 2), (3, 4), (5, None)]
