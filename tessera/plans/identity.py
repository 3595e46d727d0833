"""Jobs over the identity graph: account-attribute links (``identity_edges``) and vertex rows (``entities``).

A vertex's type is the first two decimal digits of its id: 11 account, 12 phone, 13 e-mail, 14 name,
15 detailed address, 16 standard address, 17 device fingerprint, 18 IP address, 19 identity document.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.identity import fingerprint, stable_id
from tessera.operators.graph import (adjacency, degrees, endpoints, expand, ego_network, reached_counts, subgraph, triplets,
                                     two_hop_counts, two_hop_pairs, vertex_type)
from tessera.operators.iterative import connected_components, materialize, nearest_labelled
from tessera.operators.relational import strip, top_k
from tessera.operators.skew import salted_join
from tessera.session import job_dir, shared_dir
from tessera.sources.files import read_rows, split_rejects
from tessera.sources.sinks import overwrite_table, publish_messages, write_lines
from tessera.sources.tables import read_table

HOT_ACCOUNT = 11100000000042
HOT_DEVICE = 17100000000007


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "identity_edges")


def _entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entities")


# ---------------------------------------------------------------- two-hop neighbourhoods

def two_hop_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered vertex pairs at undirected distance exactly two (not itself, not adjacent)."""
    return two_hop_pairs(_edges(spark, data_dir).select("src", "dst"))


TWO_HOP_NEIGHBORS_SQL = """
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM identity_edges WHERE src <> dst),
adj AS (SELECT a AS v, b AS n FROM e UNION ALL SELECT b, a FROM e)
SELECT x.n AS vid, y.n AS other FROM adj x JOIN adj y ON x.v = y.v WHERE x.n <> y.n
EXCEPT
SELECT v, n FROM adj
"""


def two_hop_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex and identity type, the number of distinct vertices of that type exactly two hops away."""
    return two_hop_counts(_edges(spark, data_dir).select("src", "dst")).select(
        "vid", vertex_type("vid").alias("vid_type"), "other_type", "neighbors")


TWO_HOP_TYPE_COUNTS_SQL = f"""
WITH pairs AS ({TWO_HOP_NEIGHBORS_SQL})
SELECT vid, CAST(substr(CAST(vid AS VARCHAR), 1, 2) AS INTEGER) AS vid_type,
       CAST(substr(CAST(other AS VARCHAR), 1, 2) AS INTEGER) AS other_type, count(*) AS neighbors
FROM pairs GROUP BY ALL
"""


def device_linked_phone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct link into a device, the number of distinct phones adjacent to its account."""
    e = _edges(spark, data_dir).select("src", "dst").distinct()
    adj = adjacency(e)
    phones = (adj.filter(vertex_type("n") == 12).groupBy(F.col("v").alias("src"))
              .agg(F.count(F.lit(1)).alias("phones")))
    links = e.filter(vertex_type("dst") == 17)
    return (links.join(phones, "src", "left")
            .select("src", "dst", F.coalesce("phones", F.lit(0)).cast("long").alias("phones")))


DEVICE_LINKED_PHONE_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM identity_edges),
adj AS (SELECT src AS v, dst AS n FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
ph AS (SELECT v, count(*) AS phones FROM adj WHERE substr(CAST(n AS VARCHAR), 1, 2) = '12' GROUP BY v)
SELECT e.src, e.dst, coalesce(ph.phones, 0)::BIGINT AS phones
FROM e LEFT JOIN ph ON e.src = ph.v WHERE substr(CAST(e.dst AS VARCHAR), 1, 2) = '17'
"""


# ---------------------------------------------------------------- components and neighbourhoods

def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components, each vertex labelled by the smallest vid it can reach."""
    return connected_components(_edges(spark, data_dir).select("src", "dst"))


def identity_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component: member vertices, accounts, devices and phones, and distinct links inside it."""
    comps = identity_components(spark, data_dir)
    members = (comps.groupBy("component")
               .agg(F.count(F.lit(1)).alias("vertices"),
                    F.count_if(vertex_type("vid") == 11).alias("accounts"),
                    F.count_if(vertex_type("vid") == 17).alias("devices"),
                    F.count_if(vertex_type("vid") == 12).alias("phones")))
    pairs = _edges(spark, data_dir).select("src", "dst").distinct()
    links = (pairs.join(comps.withColumnRenamed("vid", "src"), "src")
             .groupBy("component").agg(F.count(F.lit(1)).alias("links")))
    return (members.join(links, "component", "left")
            .select("component", "vertices", "accounts", "devices", "phones",
                    F.coalesce("links", F.lit(0)).cast("long").alias("links")))


def account_component_links(spark: SparkSession, data_dir: str, account: int = HOT_ACCOUNT) -> DataFrame:
    """Every distinct link of the component holding ``account``, with its number of rows."""
    comps = identity_components(spark, data_dir)
    target = comps.filter(F.col("vid") == F.lit(account)).select("component")
    members = comps.join(target, "component", "left_semi").select(F.col("vid").alias("src"))
    return (_edges(spark, data_dir).join(members, "src", "left_semi")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("edges")))


def identity_cluster_breakup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every component once vertices without an entity row are taken out, with their sizes."""
    links = _edges(spark, data_dir).select("src", "dst").distinct()
    known = _entities(spark, data_dir).select("vid").distinct()
    _, inside = subgraph(links, known)
    pieces = connected_components(inside).withColumnRenamed("component", "piece")
    whole = connected_components(links).join(known, "vid", "left_semi").join(pieces, "vid", "left").select(
        "vid", "component", F.coalesce("piece", "vid").alias("piece"))
    members = whole.groupBy("piece").agg(F.min("component").alias("component"), F.count(F.lit(1)).alias("vertices"),
                                         F.count_if(vertex_type("vid") == 11).alias("accounts"))
    counts = (salted_join(inside.select(F.col("src").alias("vid")), pieces, "vid")
              .groupBy("piece").agg(F.count(F.lit(1)).alias("links")))
    return members.join(counts, "piece", "left").select(
        "piece", "component", "vertices", "accounts", F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def blocked_identity_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vertex, the fewest links to a blocked vertex of each type that has one within reach."""
    links = _edges(spark, data_dir).select("src", "dst")
    vertices = endpoints(links)
    blocked = _entities(spark, data_dir).filter("status = 'blocked'").select("vid", vertex_type("vid").alias("label"))
    nearest = nearest_labelled(links, blocked.join(vertices, "vid", "left_semi"))
    return vertices.join(nearest, "vid", "left").select(
        "vid", F.coalesce("nearest", F.create_map().cast("map<int,int>")).alias("nearest"))


def identity_ego_network(spark: SparkSession, data_dir: str, source: int = HOT_ACCOUNT,
                         radius: int = 2) -> DataFrame:
    """Vertices within ``radius`` undirected hops of ``source``, labelled by hops left."""
    return ego_network(_edges(spark, data_dir).select("src", "dst"), source, radius)


IDENTITY_EGO_NETWORK_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM identity_edges WHERE src <> dst),
adj AS (SELECT src AS v, dst AS n FROM e UNION SELECT dst, src FROM e),
v0 AS (SELECT DISTINCT v AS vid FROM adj WHERE v = {HOT_ACCOUNT}),
v1 AS (SELECT DISTINCT n AS vid FROM adj JOIN v0 ON adj.v = v0.vid EXCEPT SELECT vid FROM v0),
v2 AS (SELECT DISTINCT n AS vid FROM adj JOIN v1 ON adj.v = v1.vid EXCEPT (SELECT vid FROM v0 UNION SELECT vid FROM v1))
SELECT vid, 2 AS hops_left FROM v0 UNION ALL SELECT vid, 1 FROM v1 UNION ALL SELECT vid, 0 FROM v2
"""


# ---------------------------------------------------------------- degrees

def identity_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-, out- and total degree of every endpoint, after removing exact repeated rows."""
    return degrees(_edges(spark, data_dir).distinct()).select("vid", "in_degree", "out_degree", "degree")


IDENTITY_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT * FROM identity_edges),
o AS (SELECT src AS vid, count(*) AS c FROM e GROUP BY src),
i AS (SELECT dst AS vid, count(*) AS c FROM e GROUP BY dst)
SELECT coalesce(i.vid, o.vid) AS vid, coalesce(i.c, 0) AS in_degree, coalesce(o.c, 0) AS out_degree,
       coalesce(i.c, 0) + coalesce(o.c, 0) AS degree
FROM i FULL JOIN o ON i.vid = o.vid
"""


def top_degree_vertices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vertices of highest total degree (ties by smaller vid), with their attribute text."""
    deg = identity_degrees(spark, data_dir)
    head = top_k(deg, [F.desc("degree"), F.asc("vid")], k)
    ents = _entities(spark, data_dir).select("vid", "value_text")
    return head.join(ents, "vid", "left").select("rank", "vid", "degree", "value_text")


TOP_DEGREE_VERTICES_SQL = f"""
WITH d AS ({IDENTITY_DEGREES_SQL}),
t AS (SELECT vid, degree, CAST(row_number() OVER (ORDER BY degree DESC, vid) AS INTEGER) AS rank FROM d)
SELECT t.rank, t.vid, t.degree, en.value_text FROM t LEFT JOIN entities en ON t.vid = en.vid WHERE t.rank <= 10
"""


def degree_upper_tail_cutoff(spark: SparkSession, data_dir: str, p: float = 0.05) -> DataFrame:
    """The total degree at 1-based position max(1, floor(n(1-p))) from the largest, not interpolated.

    Computed from the degree histogram (one row per distinct degree value, at most about sqrt(2 * edges)
    rows), so no global sort of the vertices is needed.
    """
    deg = identity_degrees(spark, data_dir)
    hist = deg.groupBy("degree").agg(F.count(F.lit(1)).alias("_c"))
    # windows over the bounded histogram only
    hist = (hist.withColumn("_ge", F.sum("_c").over(Window.orderBy(F.desc("degree"))
                                                    .rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_n", F.sum("_c").over(Window.partitionBy())))
    k = F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(1.0 - p)))
    return (hist.groupBy().agg(F.max("_n").alias("n"), F.max(F.when(F.col("_ge") >= k, F.col("degree"))).alias("cutoff"))
            .select(F.col("n").cast("long"), F.col("cutoff").cast("long")))


DEGREE_UPPER_TAIL_CUTOFF_SQL = f"""
WITH d AS ({IDENTITY_DEGREES_SQL}),
r AS (SELECT degree, row_number() OVER (ORDER BY degree DESC) AS pos, count(*) OVER () AS n FROM d)
SELECT n, degree AS cutoff FROM r WHERE pos = greatest(1, floor(n * (1 - 0.05)))
"""


# ---------------------------------------------------------------- attributes of vertices and links

def identity_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link with both endpoints' text and status; endpoints without a vertex row get defaults."""
    ents = _entities(spark, data_dir).select("vid", F.col("value_text").alias("value"), "status")
    t = triplets(_edges(spark, data_dir).select("src", "dst", "source", "edge_ts"), ents,
                 default={"value": "missing", "status": "unknown"})
    return t.select("src", "dst", "source", "edge_ts", "src_value", "src_status", "dst_value", "dst_status")


IDENTITY_TRIPLETS_SQL = """
SELECT e.src, e.dst, e.source, e.edge_ts,
       CASE WHEN s.vid IS NULL THEN 'missing' ELSE s.value_text END AS src_value,
       CASE WHEN s.vid IS NULL THEN 'unknown' ELSE s.status END AS src_status,
       CASE WHEN d.vid IS NULL THEN 'missing' ELSE d.value_text END AS dst_value,
       CASE WHEN d.vid IS NULL THEN 'unknown' ELSE d.status END AS dst_status
FROM identity_edges e LEFT JOIN entities s ON e.src = s.vid LEFT JOIN entities d ON e.dst = d.vid
"""


def entity_lookup(spark: SparkSession, data_dir: str, vid: int = HOT_DEVICE) -> DataFrame:
    """Every link row stored under one id (either end), with the neighbour's attribute text."""
    e = _edges(spark, data_dir).filter((F.col("src") == F.lit(vid)) | (F.col("dst") == F.lit(vid)))
    e = e.select(F.when(F.col("src") == F.lit(vid), F.col("dst")).otherwise(F.col("src")).alias("neighbor"),
                 "source", "edge_ts")
    ents = _entities(spark, data_dir).select(F.col("vid").alias("neighbor"), "value_text")
    return e.join(ents, "neighbor", "left").select("neighbor", "source", "edge_ts", "value_text")


ENTITY_LOOKUP_SQL = f"""
SELECT CASE WHEN e.src = {HOT_DEVICE} THEN e.dst ELSE e.src END AS neighbor, e.source, e.edge_ts, en.value_text
FROM identity_edges e LEFT JOIN entities en ON en.vid = CASE WHEN e.src = {HOT_DEVICE} THEN e.dst ELSE e.src END
WHERE e.src = {HOT_DEVICE} OR e.dst = {HOT_DEVICE}
"""


def identity_trade_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade links among vertices that are not blocked; filtering edges never removes a vertex."""
    e = _edges(spark, data_dir)
    blocked = _entities(spark, data_dir).filter(F.col("status") == "blocked").select("vid")
    verts = endpoints(e).join(blocked, "vid", "left_anti")
    _, kept = subgraph(e.select("src", "dst").where(F.col("source") == "trade"), verts)
    return (verts.select(F.lit("vertex").alias("kind"), F.col("vid").alias("src"), F.lit(None).cast("long").alias("dst"))
            .unionByName(kept.distinct().select(F.lit("edge").alias("kind"), "src", "dst")))


IDENTITY_TRADE_SUBGRAPH_SQL = """
WITH v AS (SELECT src AS vid FROM identity_edges UNION SELECT dst FROM identity_edges),
k AS (SELECT vid FROM v WHERE vid NOT IN (SELECT vid FROM entities WHERE status = 'blocked'))
SELECT 'vertex' AS kind, vid AS src, CAST(NULL AS BIGINT) AS dst FROM k
UNION ALL
SELECT DISTINCT 'edge', src, dst FROM identity_edges
WHERE source = 'trade' AND src IN (SELECT vid FROM k) AND dst IN (SELECT vid FROM k)
"""


def trade_graph_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade links plus the login and registration links that touch a trade vertex."""
    e = _edges(spark, data_dir).select("src", "dst", "source")
    return expand(e.filter(F.col("source") == "trade"), e.filter(F.col("source").isin("login", "reg")))


TRADE_GRAPH_EXPANSION_SQL = """
WITH b AS (SELECT DISTINCT src, dst FROM identity_edges WHERE source = 'trade'),
d AS (SELECT DISTINCT src, dst FROM identity_edges WHERE source IN ('login', 'reg')
      EXCEPT SELECT src, dst FROM b),
v AS (SELECT src AS vid FROM b UNION SELECT dst FROM b)
SELECT src, dst, 'base' AS origin FROM b
UNION ALL
SELECT src, dst, 'donor' FROM d WHERE src IN (SELECT vid FROM v) OR dst IN (SELECT vid FROM v)
"""


def entity_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose text changes when the snapshot is cleaned (trimmed; e-mails lower-cased)."""
    ents = _entities(spark, data_dir)
    cleaned = strip("value_text")
    cleaned = F.when(F.col("vtype") == 13, F.lower(cleaned)).otherwise(cleaned)
    return (ents.select("vid", F.col("value_text").alias("_a"), cleaned.alias("value"))
            .filter(~F.col("_a").eqNullSafe(F.col("value"))).select("vid", "value"))


def entity_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case MD5 of each entity's text as stored; NULL or empty text gives ''."""
    return _entities(spark, data_dir).select("vid", fingerprint("value_text").alias("fingerprint"))


ENTITY_FINGERPRINTS_SQL = """
SELECT vid, CASE WHEN value_text IS NULL OR value_text = '' THEN '' ELSE upper(md5(value_text)) END AS fingerprint
FROM entities
"""


def entity_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 64-bit id from the first 8 MD5 bytes of each entity's text (little-endian, signed)."""
    return (_entities(spark, data_dir).filter(F.col("value_text").isNotNull())
            .select("vid", stable_id("value_text").alias("hashed_id")))


def status_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status text as a risk level (active 0, watch 1, blocked 2, anything else 0); NULL text becomes ''."""
    s = F.col("status")
    risk = F.when(s == "watch", 1).when(s == "blocked", 2).otherwise(0).cast("int")
    return _entities(spark, data_dir).select("vid", risk.alias("risk"),
                                             F.coalesce("value_text", F.lit("")).alias("value_text"))


STATUS_RECODE_SQL = """
SELECT vid, CAST(CASE status WHEN 'watch' THEN 1 WHEN 'blocked' THEN 2 ELSE 0 END AS INTEGER) AS risk,
       coalesce(value_text, '') AS value_text
FROM entities
"""


# ---------------------------------------------------------------- per-day keys, summaries and exports

def link_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day of the links: yyyyMMdd keys of the day and the day before, links and first time."""
    e = _edges(spark, data_dir).withColumn("_d", F.to_date("edge_ts"))
    return (e.groupBy("_d").agg(F.count(F.lit(1)).alias("links"), F.min("edge_ts").alias("_first"))
            .select(F.date_format("_d", "yyyyMMdd").alias("day_key"),
                    F.date_format(F.date_sub("_d", 1), "yyyyMMdd").alias("prev_key"), "links",
                    F.date_format("_first", "yyyy-MM-dd HH:mm:ss").alias("first_seen")))


LINK_DAY_KEYS_SQL = """
SELECT strftime(CAST(edge_ts AS DATE), '%Y%m%d') AS day_key,
       strftime(CAST(edge_ts AS DATE) - INTERVAL 1 DAY, '%Y%m%d') AS prev_key,
       count(*) AS links, strftime(min(edge_ts), '%Y-%m-%d %H:%M:%S') AS first_seen
FROM identity_edges GROUP BY CAST(edge_ts AS DATE)
"""


def link_summary(edges: DataFrame) -> DataFrame:
    """Per (day, source, type_pair): link rows and distinct accounts."""
    return (edges.groupBy("day", "source", "type_pair")
            .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("src").alias("accounts")))


def link_daily_summary(spark: SparkSession, data_dir: str, table: str = "link_daily_summary",
                       location: str | None = None) -> DataFrame:
    """Daily link summary written to a catalog table that is created once and overwritten on every run."""
    location = location or os.path.join(shared_dir(spark), "tables", table)
    return overwrite_table(spark, link_summary(_edges(spark, data_dir)), table, location)


LINK_DAILY_SUMMARY_SQL = """
SELECT day, source, type_pair, count(*) AS links, count(DISTINCT src) AS accounts
FROM identity_edges GROUP BY day, source, type_pair
"""


def link_lines(edges: DataFrame) -> DataFrame:
    """Tab-separated text of each link; NULL fields are written empty."""
    fields = [F.col("src").cast("string"), F.col("dst").cast("string"), F.col("weight").cast("string"),
              F.date_format("edge_ts", "yyyy-MM-dd HH:mm:ss"), F.col("source"), F.col("type_pair"), F.col("day")]
    return edges.select(F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields]).alias("line"))


def link_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     transport: str = "files") -> DataFrame:
    """Write the links as tab-separated text and publish them as JSON messages keyed by src."""
    out_dir = out_dir or job_dir(spark, "link_text_export")
    edges = _edges(spark, data_dir)
    lines = link_lines(edges)
    write_lines(lines, "line", os.path.join(out_dir, "lines"))
    publish_messages(edges, "src", os.path.join(out_dir, "messages"), transport=transport)
    return lines


def reload_links(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Typed links from the delivered files in the folders ``tsv``, ``csv`` and ``json`` of ``folder``.

    Lines that do not fit the schema give no link; their format and raw text go to ``rejects`` beside the files.
    """
    found = []
    for kind in ("tsv", "csv", "json"):
        # parsed once, with all columns: a reader that skips columns would not see what is wrong with them
        rows = materialize(read_rows(spark, os.path.join(folder, kind), kind, schema))
        found.append(split_rejects(rows, os.path.join(folder, "rejects"), kind).select(F.lit(kind).alias("format"), "*"))
    return reduce(DataFrame.unionByName, found)


def account_source_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, its distinct non-empty link sources sorted and joined by '|'."""
    e = _edges(spark, data_dir)
    return (e.groupBy("src").agg(F.collect_set("source").alias("_s"))
            .select("src", F.array_join(F.array_sort(F.filter("_s", lambda x: x != "")), "|").alias("sources")))


ACCOUNT_SOURCE_TOKENS_SQL = """
SELECT src, coalesce(string_agg(DISTINCT source, '|' ORDER BY source) FILTER (WHERE source <> ''), '') AS sources
FROM identity_edges GROUP BY src
"""


DEVICE_COUNTERS = ["fpRelLoginUserInAll", "fpRelRegUserInAll", "fpRelUserInAll", "fpRelMobileInAll",
                   "fpRelIpInAll", "fpRelAddressInAll"]


def device_counters(edges: DataFrame, entities: DataFrame) -> DataFrame:
    """Per device, the six relation counters as ``(ufpd, column_name, column_value)`` rows, zeros dropped.

    The attributes of a device's accounts are counted block by block, so a busy account's never meet all its devices as rows.
    """
    e = edges.distinct()
    dev = e.filter(F.col("type_pair") == "11-17").select(F.col("src").alias("acct"), F.col("dst").alias("device"),
                                                        "source")
    users = dev.groupBy("device").agg(
        F.count_distinct(F.when(F.col("source") == "login", F.col("acct"))).alias("fpRelLoginUserInAll"),
        F.count_distinct(F.when(F.col("source") == "reg", F.col("acct"))).alias("fpRelRegUserInAll"),
        F.count_distinct("acct").alias("fpRelUserInAll"))
    attrs = e.select(F.col("src").alias("v"), F.col("dst").alias("n")).filter(vertex_type("n").isin(12, 18, 15)).distinct()
    kinds = dict(zip(DEVICE_COUNTERS[3:], (12, 18, 15)))
    reached = (reached_counts(dev.select(F.col("device").alias("v"), F.col("acct").alias("n")).distinct(), attrs)
               .groupBy(F.col("vid").alias("device"))
               .agg(*[F.sum(F.when(F.col("other_type") == t, F.col("neighbors"))).alias(n) for n, t in kinds.items()]))
    counters = users.join(reached, "device", "left").fillna(0, subset=DEVICE_COUNTERS[3:])
    names = entities.select(F.col("vid").alias("device"), F.trim("value_text").alias("_text"))
    counters = counters.join(names, "device", "left").withColumn(
        "ufpd", F.coalesce("_text", F.col("device").cast("string")))
    stacked = counters.select("ufpd", F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).cast("long").alias("column_value")) for n in DEVICE_COUNTERS])))
    return stacked.filter(F.col("column_value") != 0)


def device_profile_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            transport: str = "files") -> DataFrame:
    """Relation counters per device fingerprint, published as JSON messages keyed by the fingerprint."""
    # written, since messages and result both read them
    rows = materialize(device_counters(_edges(spark, data_dir), _entities(spark, data_dir)))
    publish_messages(rows, "ufpd", out_dir or job_dir(spark, "device_profile_messages"), transport=transport)
    return rows


DEVICE_PROFILE_MESSAGES_SQL = """
WITH e AS (SELECT DISTINCT * FROM identity_edges),
dev AS (SELECT src AS acct, dst AS device, source FROM e WHERE type_pair = '11-17'),
u AS (SELECT device, count(DISTINCT acct) FILTER (WHERE source = 'login') AS c1,
             count(DISTINCT acct) FILTER (WHERE source = 'reg') AS c2, count(DISTINCT acct) AS c3
      FROM dev GROUP BY device),
attrs AS (SELECT DISTINCT src AS acct, dst AS attr, substr(CAST(dst AS VARCHAR), 1, 2) AS t FROM e
       WHERE substr(CAST(dst AS VARCHAR), 1, 2) IN ('12', '18', '15')),
r AS (SELECT d.device, count(DISTINCT attr) FILTER (WHERE t = '12') AS c4,
             count(DISTINCT attr) FILTER (WHERE t = '18') AS c5, count(DISTINCT attr) FILTER (WHERE t = '15') AS c6
      FROM (SELECT DISTINCT device, acct FROM dev) d JOIN attrs ON d.acct = attrs.acct GROUP BY d.device),
c AS (SELECT coalesce(trim(en.value_text), CAST(u.device AS VARCHAR)) AS ufpd, u.c1, u.c2, u.c3,
             coalesce(r.c4, 0) AS c4, coalesce(r.c5, 0) AS c5, coalesce(r.c6, 0) AS c6
      FROM u LEFT JOIN r ON u.device = r.device LEFT JOIN entities en ON en.vid = u.device)
SELECT * FROM (
  SELECT ufpd, 'fpRelLoginUserInAll' AS column_name, c1::BIGINT AS column_value FROM c
  UNION ALL SELECT ufpd, 'fpRelRegUserInAll', c2 FROM c
  UNION ALL SELECT ufpd, 'fpRelUserInAll', c3 FROM c
  UNION ALL SELECT ufpd, 'fpRelMobileInAll', c4 FROM c
  UNION ALL SELECT ufpd, 'fpRelIpInAll', c5 FROM c
  UNION ALL SELECT ufpd, 'fpRelAddressInAll', c6 FROM c) WHERE column_value <> 0
"""


def accounts_without_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account profiles never seen as the account side of an identity link."""
    acc = read_table(spark, data_dir, "accounts").select("account_id", "signup_ts")
    srcs = _edges(spark, data_dir).select(F.col("src").alias("account_id"))
    return acc.join(srcs, "account_id", "left_anti")


ACCOUNTS_WITHOUT_LINKS_SQL = """
SELECT account_id, signup_ts FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM identity_edges e WHERE e.src = a.account_id)
"""
