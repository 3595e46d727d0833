"""Jobs over payments between accounts (``transfers``) and account profiles (``accounts``)."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import iterative as I
from tessera.operators.relational import cogroup_lists, global_row_number, top_k
from tessera.operators.skew import salted_join
from tessera.session import job_dir
from tessera.sources.files import read_edge_list, write_edge_list
from tessera.sources.tables import read_table
from tessera.sources.writers import FolderWriter, deliver


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfers")


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def _simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected simple payment graph ``(a < b)``."""
    return G.simple_undirected(_transfers(spark, data_dir))


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed payment links without self-payments."""
    return _transfers(spark, data_dir).select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()


# ---------------------------------------------------------------- relational reports

def account_payment_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account key on either side: its profile names and the amounts it paid (sorted, repeats kept)."""
    acc = _accounts(spark, data_dir).filter(F.col("display_name").isNotNull())
    keys_only = _accounts(spark, data_dir).select("account_id")
    pay = _transfers(spark, data_dir).filter(F.col("amount").isNotNull()).select(F.col("src").alias("account_id"),
                                                                                  "amount")
    grouped = cogroup_lists(acc, pay, "account_id", "display_name", "amount", "names", "amounts")
    # every profile key and every payer key is a row even when all its values are NULL
    keys = keys_only.union(_transfers(spark, data_dir).select(F.col("src").alias("account_id"))).distinct()
    return (keys.join(grouped, "account_id", "left")
            .select("account_id", F.coalesce("names", F.array().cast("array<string>")).alias("names"),
                    F.coalesce("amounts", F.array().cast("array<bigint>")).alias("amounts")))


ACCOUNT_PAYMENT_COGROUP_SQL = """
WITH k AS (SELECT account_id FROM accounts UNION SELECT src FROM transfers),
n AS (SELECT account_id, list(display_name ORDER BY display_name) AS names FROM accounts
      WHERE display_name IS NOT NULL GROUP BY account_id),
a AS (SELECT src, list(amount ORDER BY amount) AS amounts FROM transfers WHERE amount IS NOT NULL GROUP BY src)
SELECT k.account_id, coalesce(n.names, []::VARCHAR[]) AS names, coalesce(a.amounts, []::BIGINT[]) AS amounts
FROM k LEFT JOIN n ON k.account_id = n.account_id LEFT JOIN a ON k.account_id = a.src
"""


def account_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile with its outgoing payment rows and distinct payees (0 when none).

    Payments are aggregated per payer before the join, so a hot payer is one row on the join.
    """
    per = (_transfers(spark, data_dir).groupBy(F.col("src").alias("account_id"))
           .agg(F.count(F.lit(1)).alias("payments"), F.count_distinct("dst").alias("payees")))
    return (_accounts(spark, data_dir).select("account_id", "display_name").join(per, "account_id", "left")
            .select("account_id", "display_name", F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                    F.coalesce("payees", F.lit(0)).cast("long").alias("payees")))


ACCOUNT_PAYMENT_COUNTS_SQL = """
SELECT a.account_id, a.display_name, coalesce(t.payments, 0) AS payments, coalesce(t.payees, 0) AS payees
FROM accounts a LEFT JOIN (SELECT src, count(*) AS payments, count(DISTINCT dst) AS payees FROM transfers GROUP BY src) t
ON a.account_id = t.src
"""


def accounts_by_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All profiles numbered 1..n by signup time, then account id."""
    acc = _accounts(spark, data_dir).select("account_id", "signup_ts")
    return global_row_number(acc, ["signup_ts", "account_id"]).select("account_id", "signup_ts", "row_number")


ACCOUNTS_BY_SIGNUP_SQL = """
SELECT account_id, signup_ts, row_number() OVER (ORDER BY signup_ts, account_id) AS row_number FROM accounts
"""


def city_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the account names sorted and joined by ',', with the joined length."""
    acc = _accounts(spark, data_dir).filter(F.col("city").isNotNull() & F.col("display_name").isNotNull())
    return (acc.groupBy("city").agg(F.array_join(F.array_sort(F.collect_list("display_name")), ",").alias("names"))
            .withColumn("length", F.length("names")))


CITY_NAME_LISTS_SQL = """
SELECT city, string_agg(display_name, ',' ORDER BY display_name) AS names,
       CAST(length(string_agg(display_name, ',' ORDER BY display_name)) AS INTEGER) AS length
FROM accounts WHERE city IS NOT NULL AND display_name IS NOT NULL GROUP BY city
"""


def top_payers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` payers with the largest total amount, ties by smaller id."""
    totals = (_transfers(spark, data_dir).filter(F.col("amount").isNotNull())
              .groupBy("src").agg(F.sum("amount").alias("total")))
    return top_k(totals, [F.desc("total"), F.asc("src")], k, "position").select("position", "src", "total")


TOP_PAYERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, src) AS INTEGER) AS position, src, total
FROM (SELECT src, sum(amount)::BIGINT AS total FROM transfers WHERE amount IS NOT NULL GROUP BY src)
QUALIFY position <= 10
"""


def transfer_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per (payer, payee): payment rows, total amount and earliest day."""
    return (_transfers(spark, data_dir).groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total"), F.min("day").alias("first_day")))


TRANSFER_PAIR_TOTALS_SQL = """
SELECT src, dst, count(*) AS payments, sum(amount)::BIGINT AS total, min(day) AS first_day FROM transfers GROUP BY src, dst
"""


def payment_amount_fold(spark: SparkSession, data_dir: str, initial: int = 1):
    """Fold of all amounts from ``initial`` (applied once), with the row count also observed as a side metric.

    The observation is filled when the returned DataFrame is first executed; read it from
    ``payment_amount_fold.observation`` afterwards. The observed plan runs in a child session (same
    SparkContext): registering an observation makes a session unserializable, which would break later ML
    fits in the caller's session whose models keep a reference to it.
    """
    from pyspark.sql import Observation

    obs = Observation("payment_rows")
    child = spark.newSession()
    t = _transfers(child, data_dir).observe(obs, F.count(F.lit(1)).alias("rows"))
    out = t.agg((F.lit(initial) + F.coalesce(F.sum("amount"), F.lit(0))).cast("long").alias("total"),
                F.count(F.lit(1)).alias("rows"), F.count_if(F.col("amount").isNull()).alias("null_amounts"))
    payment_amount_fold.observation = obs
    return out


PAYMENT_AMOUNT_FOLD_SQL = """
SELECT (1 + coalesce(sum(amount), 0))::BIGINT AS total, count(*) AS rows, count(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM transfers
"""


def balance_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: the sum of ``balance - amount`` it receives as payer and ``balance + amount`` as payee.

    A value needs both of its operands (the account's own balance and the amount), so the payment side is
    aggregated per account first and joined to the profiles once: no per-payment join, no hot-key shuffle.
    """
    t = _transfers(spark, data_dir)
    sides = t.select(F.inline(F.array(
        F.struct(F.col("src").alias("account_id"), (-F.col("amount")).alias("signed")),
        F.struct(F.col("dst").alias("account_id"), F.col("amount").alias("signed")))))
    per = sides.groupBy("account_id").agg(F.count("signed").alias("_n"), F.sum("signed").alias("_s"))
    bal = _accounts(spark, data_dir).select("account_id", "balance")
    flow = F.when((F.col("_n") > 0) & F.col("balance").isNotNull(), F.col("_n") * F.col("balance") + F.col("_s"))
    return per.join(bal, "account_id", "left").select("account_id", flow.cast("long").alias("flow"))


BALANCE_FLOW_MESSAGES_SQL = """
WITH m AS (SELECT t.src AS account_id, a.balance - t.amount AS v FROM transfers t LEFT JOIN accounts a ON a.account_id = t.src
           UNION ALL
           SELECT t.dst, a.balance + t.amount FROM transfers t LEFT JOIN accounts a ON a.account_id = t.dst)
SELECT account_id, sum(v)::BIGINT AS flow FROM m GROUP BY account_id
"""


def older_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payee, the number of distinct strictly older payers and their mean age."""
    ages = _accounts(spark, data_dir).filter(F.col("age").isNotNull()).select("account_id", "age")
    links = _links(spark, data_dir)
    e = (links.join(ages.select(F.col("account_id").alias("src"), F.col("age").alias("src_age")), "src")
         .join(ages.select(F.col("account_id").alias("dst"), F.col("age").alias("dst_age")), "dst")
         .filter(F.col("src_age") > F.col("dst_age")))
    return e.groupBy(F.col("dst").alias("account_id")).agg(F.count(F.lit(1)).alias("older_payers"),
                                                          F.avg("src_age").alias("mean_age"))


OLDER_PAYERS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM transfers WHERE src <> dst)
SELECT e.dst AS account_id, count(*) AS older_payers, avg(s.age) AS mean_age
FROM e JOIN accounts s ON s.account_id = e.src JOIN accounts d ON d.account_id = e.dst
WHERE s.age IS NOT NULL AND d.age IS NOT NULL AND s.age > d.age GROUP BY e.dst
"""


# ---------------------------------------------------------------- graph structure

SIMPLE_SQL = "SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM transfers WHERE src <> dst"


def common_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per undirected payment edge ``u < v``, the number of counterparties both share."""
    return G.common_neighbor_counts(_simple(spark, data_dir))


COMMON_NEIGHBOR_COUNTS_SQL = f"""
WITH e AS ({SIMPLE_SQL}), adj AS (SELECT a AS v, b AS n FROM e UNION ALL SELECT b, a FROM e),
c AS (SELECT e.a, e.b, count(*) AS common FROM e JOIN adj x ON x.v = e.a JOIN adj y ON y.v = e.b AND y.n = x.n
      GROUP BY e.a, e.b)
SELECT e.a AS u, e.b AS v, coalesce(c.common, 0) AS common FROM e LEFT JOIN c ON e.a = c.a AND e.b = c.b
"""


def transfer_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each account of the undirected simple payment graph."""
    return G.triangle_counts(_simple(spark, data_dir))


TRANSFER_TRIANGLE_COUNTS_SQL = f"""
WITH e AS ({SIMPLE_SQL}), adj AS (SELECT a AS v, b AS n FROM e UNION ALL SELECT b, a FROM e),
t AS (SELECT x.v, count(*) AS c FROM adj x JOIN adj y ON x.v = y.v AND x.n < y.n
      JOIN e ON e.a = x.n AND e.b = y.n GROUP BY x.v)
SELECT v.v AS vid, coalesce(t.c, 0) AS triangles FROM (SELECT DISTINCT v FROM adj) v LEFT JOIN t ON v.v = t.v
"""


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering coefficient ``t / (d(d-1)/2)`` per account (0 when d < 2), plus the mean over all."""
    pairs = _simple(spark, data_dir)
    deg = G.symmetric(pairs).groupBy(F.col("v").alias("vid")).agg(F.count(F.lit(1)).alias("degree"))
    tri = G.triangle_counts(pairs)
    per = deg.join(tri, "vid").withColumn(
        "coefficient", F.when(F.col("degree") < 2, F.lit(0.0))
        .otherwise(F.col("triangles") / (F.col("degree") * (F.col("degree") - 1) / 2.0)))
    mean = per.agg(F.avg("coefficient").alias("coefficient")).select(
        F.lit(None).cast("long").alias("vid"), F.lit(None).cast("long").alias("degree"),
        F.lit(None).cast("long").alias("triangles"), "coefficient")
    return per.select("vid", "degree", "triangles", "coefficient").unionByName(mean)


CLUSTERING_COEFFICIENTS_SQL = f"""
WITH t AS ({TRANSFER_TRIANGLE_COUNTS_SQL}),
e AS ({SIMPLE_SQL}), d AS (SELECT v, count(*) AS degree FROM (SELECT a AS v FROM e UNION ALL SELECT b FROM e) GROUP BY v),
p AS (SELECT d.v AS vid, d.degree, t.triangles,
             CASE WHEN d.degree < 2 THEN 0.0 ELSE t.triangles / (d.degree * (d.degree - 1) / 2.0) END AS coefficient
      FROM d JOIN t ON d.v = t.vid)
SELECT * FROM p UNION ALL SELECT NULL, NULL, NULL, avg(coefficient) FROM p
"""


def payment_graph_laplacian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse ``D - A`` of the undirected simple payment graph."""
    return G.laplacian(_simple(spark, data_dir))


PAYMENT_GRAPH_LAPLACIAN_SQL = f"""
WITH e AS ({SIMPLE_SQL}), adj AS (SELECT a AS v, b AS n FROM e UNION ALL SELECT b, a FROM e)
SELECT v AS i, v AS j, CAST(count(*) AS DOUBLE) AS value FROM adj GROUP BY v
UNION ALL SELECT v, n, -1.0 FROM adj
"""


# ---------------------------------------------------------------- iterative graph algorithms

def transfer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised PageRank of every account over distinct payment links."""
    return I.pagerank(_transfers(spark, data_dir).select("src", "dst"))


def top_ranked_accounts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` top-ranked accounts of the payment subgraph among profiles with both name and age."""
    full = _accounts(spark, data_dir).filter(F.col("display_name").isNotNull() & F.col("age").isNotNull())
    keep = full.select(F.col("account_id").alias("vid"))
    _, e = G.subgraph(_links(spark, data_dir), keep)
    ranks = I.pagerank(e, tol=1e-3 * 0.15)
    head = top_k(ranks, [F.desc("rank"), F.asc("vid")], k, "position")
    names = full.select(F.col("account_id").alias("vid"), "display_name")
    return (head.join(names, "vid").select("position", F.col("vid").alias("account_id"), "display_name", "rank"))


def _source_account(spark: SparkSession, data_dir: str, source: int | None) -> int:
    if source is not None:
        return source
    return _transfers(spark, data_dir).agg(F.min("src")).first()[0]


def _weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_transfers(spark, data_dir).filter(F.col("amount").isNotNull() & (F.col("amount") > 0))
            .select("src", "dst", F.col("amount").alias("weight")))


def transfer_shortest_distances(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """Least total amount along directed payment paths from ``source`` to every account (NULL if none)."""
    src = _source_account(spark, data_dir, source)
    best = I.shortest_paths(_weighted(spark, data_dir), src)
    verts = G.endpoints(_transfers(spark, data_dir))
    return verts.join(best, "vid", "left").select("vid", "distance")


def transfer_shortest_paths(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """Shortest payment path from ``source`` to every reachable account; ties by smallest id sequence."""
    src = _source_account(spark, data_dir, source)
    return I.shortest_paths(_weighted(spark, data_dir), src, with_paths=True).select("vid", "distance", "path")


def transfer_cycle_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts on a directed payment cycle of two or three distinct accounts, with the shortest length."""
    links = _links(spark, data_dir)
    # a vertex can only lie on a cycle if it both pays and is paid
    both = links.select(F.col("src").alias("v")).distinct().join(
        links.select(F.col("dst").alias("v")).distinct(), "v", "left_semi")
    e = links.join(both.withColumnRenamed("v", "src"), "src", "left_semi") \
        .join(both.withColumnRenamed("v", "dst"), "dst", "left_semi")
    two = (e.join(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ["src", "dst"], "left_semi")
           .select(F.col("src").alias("vid"), F.lit(2).alias("cycle_len")))
    p = e.select(F.col("src").alias("v"), F.col("dst").alias("a"))
    q = e.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    back = e.select(F.col("src").alias("b"), F.col("dst").alias("v"))
    three = (p.join(q, "a").filter((F.col("b") != F.col("v"))).join(back, ["b", "v"], "left_semi")
             .select(F.col("v").alias("vid"), F.lit(3).alias("cycle_len")))
    return two.unionByName(three).groupBy("vid").agg(F.min("cycle_len").cast("int").alias("cycle_len"))


TRANSFER_CYCLE_ACCOUNTS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM transfers WHERE src <> dst),
c AS (SELECT x.src AS vid, 2 AS len FROM e x JOIN e y ON x.dst = y.src AND y.dst = x.src
      UNION ALL
      SELECT x.src, 3 FROM e x JOIN e y ON x.dst = y.src JOIN e z ON y.dst = z.src AND z.dst = x.src
      WHERE y.dst <> x.src)
SELECT vid, CAST(min(len) AS INTEGER) AS cycle_len FROM c GROUP BY vid
"""


def strongly_connected_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly connected components of the payment graph, labelled by their smallest account id."""
    return I.strongly_connected_components(_transfers(spark, data_dir).select("src", "dst"))


def transfer_label_propagation(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """Communities after ``rounds`` synchronous label-propagation rounds over undirected payment links."""
    return I.label_propagation(_transfers(spark, data_dir).select("src", "dst"), rounds)


def sampled_path_lengths(spark: SparkSession, data_dir: str, fraction: float = 0.02, seed: int = 7) -> DataFrame:
    """Hop distances from a repeatable 2% vertex sample of the undirected payment graph.

    Rows: one per distance with the number of distinct unordered (origin, vertex) pairs at that distance;
    every row also carries the pair count, mean, standard deviation and maximum over non-zero lengths.
    The sample is taken by hashing vertex ids, so it is stable across runs and partitionings.
    """
    t = _transfers(spark, data_dir).select("src", "dst")
    verts = G.endpoints(t)
    scale = 1_000_000
    sample = verts.filter(F.pmod(F.xxhash64("vid", F.lit(seed)), F.lit(scale)) < F.lit(int(fraction * scale)))
    numbered = I.materialize(global_row_number(sample, ["vid"], "number").withColumn("number", F.col("number") - 1))
    hops = I.multi_source_hops(t, numbered)
    origins = F.aggregate("origins", F.lit(0).cast("long"), lambda n, word: n + F.bit_count(word))
    found = hops.select("vid", "dist", origins.alias("n")).join(numbered.select("vid", F.lit(True).alias("sampled")), "vid", "left")
    # a pair of two sampled vertices is found from both of them, except at distance 0
    twice = F.coalesce(F.sum(F.when(F.col("sampled") & (F.col("dist") > 0), F.col("n"))), F.lit(0).cast("long"))
    hist = I.materialize(found.groupBy(F.col("dist").alias("distance")).agg(
        (F.sum("n") - F.shiftright(twice, 1)).alias("pairs")))
    # one row for each distance, at most
    rows = np.array(hist.filter("distance > 0").orderBy("distance").collect(), float).reshape(-1, 2)
    length, pairs = rows.T
    total = pairs.sum()
    mean = float(length @ pairs / total) if total else None
    spread = float(np.sqrt((length - mean) ** 2 @ pairs / (total - 1))) if total > 1 else None
    stats = {"nonzero_pairs": F.lit(int(total)).cast("long"), "mean_length": F.lit(mean).cast("double"),
             "stddev_length": F.lit(spread).cast("double"), "max_length": F.lit(int(length[-1]) if total else None).cast("int")}
    return hist.select("distance", "pairs", *[value.alias(name) for name, value in stats.items()])


# ---------------------------------------------------------------- balances and snapshots

def account_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day with payments: paid, received, and the balance carried up to the end of that day.

    Payments are summed by account and day before anything else, so a busy account brings one row for each day to the
    running sum. An account without payments keeps one row with its balance.
    """
    amount = F.coalesce("amount", F.lit(0))
    sides = F.array(F.struct(F.col("src").alias("account_id"), amount.alias("paid"), F.lit(0).cast("long").alias("received")),
                    F.struct(F.col("dst").alias("account_id"), F.lit(0).cast("long").alias("paid"), amount.alias("received")))
    days = (_transfers(spark, data_dir).select("day", F.explode(sides).alias("s")).groupBy("s.account_id", "day")
            .agg(F.sum("s.paid").alias("paid"), F.sum("s.received").alias("received")))
    upto = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    moved = days.withColumn("moved", F.sum(F.col("received") - F.col("paid")).over(upto))
    accounts = _accounts(spark, data_dir).groupBy("account_id").agg(F.min("balance").alias("balance"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return accounts.join(moved, "account_id", "left").select(
        "account_id", "day", zero("paid").alias("paid"), zero("received").alias("received"),
        (F.col("balance") + zero("moved")).alias("closing"))


ACCOUNT_DAILY_LEDGER_SQL = """
WITH s AS (SELECT src AS account_id, day, coalesce(amount, 0) AS paid, 0 AS received FROM transfers
           UNION ALL SELECT dst, day, 0, coalesce(amount, 0) FROM transfers),
d AS (SELECT account_id, day, sum(paid) AS paid, sum(received) AS received FROM s GROUP BY ALL),
a AS (SELECT account_id, min(balance) AS balance FROM accounts GROUP BY account_id)
SELECT a.account_id, d.day, CAST(coalesce(d.paid, 0) AS BIGINT) AS paid, CAST(coalesce(d.received, 0) AS BIGINT) AS received,
       CAST(a.balance + coalesce((SELECT sum(e.received - e.paid) FROM d e WHERE e.account_id = a.account_id
                                  AND (e.day <= d.day OR e.day IS NULL)), 0) AS BIGINT) AS closing
FROM a LEFT JOIN d ON a.account_id = d.account_id
"""


def compare_edge_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every directed pair of two edge lists with its links in each, and whether the old one knows its ends."""
    links = old.withColumn("is_old", F.lit(1)).unionByName(new.withColumn("is_old", F.lit(0)))
    pairs = links.groupBy("src", "dst").agg(F.sum("is_old").alias("old_links"), F.sum(1 - F.col("is_old")).alias("new_links"))
    known = G.endpoints(old)
    for side in ("src", "dst"):
        pairs = pairs.join(known.select(F.col("vid").alias(side), F.lit(True).alias(f"{side}_known")), side, "left")
    status = F.when(F.col("new_links") == 0, "gone").when(F.col("old_links") == 0, "new").otherwise("kept")
    return pairs.select("src", "dst", status.alias("status"), "old_links", "new_links",
                        *[F.coalesce(f"{s}_known", F.lit(False)).alias(f"{s}_known") for s in ("src", "dst")])


def payment_graph_changes(spark: SparkSession, data_dir: str, split_day: str = "2026-03-16") -> DataFrame:
    """Payment relations kept, gone and new between two snapshots, which are delivered as edge-list files."""
    folder = job_dir(spark, "payment_graph_changes")
    before = F.coalesce(F.col("day") < F.lit(split_day).cast("date"), F.lit(False))
    for name, rows in (("old", before), ("new", ~before)):
        write_edge_list(_transfers(spark, data_dir).filter(rows), os.path.join(folder, name))
    return compare_edge_lists(*[read_edge_list(spark, os.path.join(folder, name)) for name in ("old", "new")])


PAYMENT_GRAPH_CHANGES_SQL = """
WITH t AS (SELECT src, dst, coalesce(day < DATE '2026-03-16', false) AS is_old FROM transfers),
k AS (SELECT src AS vid FROM t WHERE is_old UNION SELECT dst FROM t WHERE is_old),
p AS (SELECT src, dst, count(*) FILTER (WHERE is_old) AS old_links, count(*) FILTER (WHERE NOT is_old) AS new_links
      FROM t GROUP BY ALL)
SELECT src, dst, CASE WHEN new_links = 0 THEN 'gone' WHEN old_links = 0 THEN 'new' ELSE 'kept' END AS status,
       old_links, new_links, EXISTS (SELECT 1 FROM k WHERE vid = src) AS src_known,
       EXISTS (SELECT 1 FROM k WHERE vid = dst) AS dst_known FROM p
"""


# ---------------------------------------------------------------- related parties

def related_payments(transfers: DataFrame, links: DataFrame) -> DataFrame:
    """Directed pairs of accounts with payments and at least one attribute in common, counted by attribute type.

    The attributes of the account that has fewer of them are looked up at the other one, so a hub's are not unfolded for each
    of its partners. Both lookups spread hot accounts over several tasks.
    """
    owned = I.materialize(links.select("src", "dst").union(links.select("dst", "src")).toDF("account", "attribute")
                          .filter((G.vertex_type("account") == 11) & (G.vertex_type("attribute") != 11)).distinct())
    paid = I.materialize(transfers.filter("src != dst").groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.coalesce("amount", F.lit(0))).alias("amount")))
    pairs = paid.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    sizes = owned.groupBy("account").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = salted_join(pairs, sizes.select(F.col("account").alias(side), F.col("n").alias(f"n_{side}")), side)
    fewer = F.col("n_a") <= F.col("n_b")
    asked = pairs.select("a", "b", F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("account"),
                         F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("other"))
    asked = salted_join(asked, owned, "account").select("a", "b", F.struct("other", "attribute").alias("link"))
    held = owned.select(F.struct(F.col("account").alias("other"), "attribute").alias("link"))
    shared = (salted_join(asked, held, "link").groupBy("a", "b", G.vertex_type("link.attribute").alias("type"))
              .agg(F.count(F.lit(1)).alias("n")).groupBy("a", "b")
              .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("type", "n")))).alias("shared")))
    return (paid.withColumns({"a": F.least("src", "dst"), "b": F.greatest("src", "dst")}).join(shared, ["a", "b"])
            .select("src", "dst", "payments", "amount", "shared"))


def related_party_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments between accounts that share an attribute, as delivered through a writer that publishes all or nothing."""
    found = related_payments(_transfers(spark, data_dir), read_table(spark, data_dir, "identity_edges"))
    folder = os.path.join(job_dir(spark, "related-parties"), "cases")
    deliver(found, FolderWriter(folder))
    return spark.read.schema(found.schema).parquet(folder)


RELATED_PARTY_PAYMENTS_SQL = """
WITH l AS (SELECT src AS v, dst AS n FROM identity_edges UNION SELECT dst, src FROM identity_edges),
o AS (SELECT v AS account, n AS attribute, CAST(substr(CAST(n AS VARCHAR), 1, 2) AS INTEGER) AS type FROM l
      WHERE substr(CAST(v AS VARCHAR), 1, 2) = '11' AND substr(CAST(n AS VARCHAR), 1, 2) <> '11'),
p AS (SELECT src, dst, count(*) AS payments, CAST(sum(coalesce(amount, 0)) AS BIGINT) AS amount
      FROM transfers WHERE src <> dst GROUP BY ALL),
s AS (SELECT src, dst, x.type, count(*) AS n FROM p JOIN o x ON x.account = src
      JOIN o y ON y.account = dst AND y.attribute = x.attribute GROUP BY ALL)
SELECT src, dst, payments, amount, map_from_entries(list((type, n) ORDER BY type)) AS shared
FROM p JOIN s USING (src, dst) GROUP BY ALL
"""


# ---------------------------------------------------------------- spectral communities

def spectral_payment_communities(spark: SparkSession, data_dir: str, k: int = 5, rounds: int = 200,
                                 seed: int = 11) -> DataFrame:
    """Five communities of accounts: the k smallest eigenvectors of the Laplacian, then k-means.

    The embedding stays distributed. It raises ``NotConverged`` when the eigenvectors do not settle in ``rounds``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    pairs = _simple(spark, data_dir)
    x = I.laplacian_eigenvectors(G.symmetric(pairs), k, max_rounds=rounds, seed=seed)
    feats = x.select("vid", array_to_vector("x").alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="community").fit(feats)
    return model.transform(feats).select("vid", F.col("community").cast("int"))
