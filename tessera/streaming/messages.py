"""Decoding bus records into typed messages and account-attribute links.

Every function here is a plain DataFrame transformation, so the same code serves a batch read of the bus
table and a streaming read of the topic.

A record's payload is a JSON object, or a JSON string that holds one (some producers double-encode). Anything
else (NULL, empty, truncated, another JSON type) is unreadable and goes to the reject output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.identity import restore_phone
from tessera.operators.relational import strip

BUS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("recv_ts", T.TimestampType()),
])
RECORD_KEY = ["topic", "kpartition", "koffset"]

# Declared message schemas; every leaf is read as text and typed afterwards.
LOGIN_SCHEMA = "struct<id string, uid string, ph string, lt string, ip string, un string, fromType string>"
REGISTER_SCHEMA = ("struct<id string, uid string, eml string, ph string, rt string, ip string, un string, "
                   "fromType string>")
ORDER_SCHEMA = ("struct<profileId string, creationDate string, orderInfo struct<submittedIpAddress string>, "
                "shippingGroups array<struct<shippingGroupAddress struct<cityCode string, stateCode string, "
                "countyCode string, townCode string, email string, mobileNumber string, address string>>>>")

# Identity type codes of the link attributes, per topic (field name -> type code).
LOGIN_FIELDS = [("ip", 18), ("ph", 12), ("un", 14), ("id", 17)]
REGISTER_FIELDS = [("ip", 18), ("ph", 12), ("un", 14), ("eml", 13), ("id", 17)]
PHONE_KEY = 7171

LINK_COLUMNS = ["account", "event_time", "attr_value", "attr_type", "source"]


def once(value: Column) -> Column:
    """``value`` as a generated column: later filters and columns read it instead of computing it again."""
    return F.explode(F.array(value))


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def decode(raw: DataFrame) -> DataFrame:
    """Add ``_obj``: the payload as a VARIANT object, one level of JSON string unwrapped, NULL if unreadable."""
    parsed = raw.select("*", once(F.try_parse_json("payload")).alias("_v"))
    unwrapped = F.when(F.schema_of_variant("_v") == "STRING", F.try_parse_json(F.try_variant_get("_v", "$", "string")))
    parsed = parsed.select("*", once(F.when(_is_object(F.col("_v")), F.col("_v")).otherwise(unwrapped)).alias("_o"))
    return parsed.select(*raw.columns, once(F.when(_is_object(F.col("_o")), F.col("_o"))).alias("_obj"))


def rejects(decoded: DataFrame) -> DataFrame:
    """Records whose payload is not a readable JSON object."""
    return decoded.filter(F.col("_obj").isNull()).select("topic", "kpartition", "koffset", "payload", "recv_ts")


def _attr_links(account: Column, event_time: Column, fields: list[tuple[Column, int]], source: str) -> list[Column]:
    return [account.alias("account"), event_time.alias("event_time"),
            F.inline(F.array(*[F.struct(strip(c).alias("attr_value"), F.lit(code).alias("attr_type"))
                               for c, code in fields]))]


def _finish(df: DataFrame, source: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return (df.filter(F.col("attr_value").isNotNull() & (F.col("attr_value") != ""))
            .select("account", "event_time", "attr_value", F.col("attr_type").cast("int"),
                    F.lit(source).alias("source"), *keep))


def _profile_links(decoded: DataFrame, topic: str, schema: str, time_field: str, time_format: str,
                   fields: list[tuple[str, int]], source: str, keep: tuple[str, ...]) -> DataFrame:
    m = (decoded.filter((F.col("topic") == topic) & F.col("_obj").isNotNull())
         .select(once(F.try_variant_get("_obj", "$", schema)).alias("m"), *keep))
    uid = strip(F.col("m.uid"))
    when = F.try_to_timestamp(F.col(f"m.{time_field}"), F.lit(time_format)).cast("timestamp")
    m = m.select(once(F.struct(uid.alias("_uid"), when.alias("_t"))).alias("_k"), "m", *keep).select(
        "_k.*", "m", *keep).filter(
        F.col("_uid").isNotNull() & (F.col("_uid") != "") & F.col("_t").isNotNull())
    rows = m.select(*_attr_links(F.concat(F.lit("11"), F.col("_uid")), F.col("_t"),
                                 [(F.col(f"m.{f}"), code) for f, code in fields], source), *keep)
    return _finish(rows, source, keep)


def login_links(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Login record -> links to its IP (18), phone (12), name (14) and device (17) at time ``lt``.

    ``keep`` names columns of the record that each link carries on.
    """
    return _profile_links(decoded, "login", LOGIN_SCHEMA, "lt", "yyyy-MM-dd HH:mm:ss", LOGIN_FIELDS, "login", keep)


def register_links(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Registration record -> login's links plus the e-mail (13), at time ``rt`` with milliseconds."""
    return _profile_links(decoded, "register", REGISTER_SCHEMA, "rt", "yyyy-MM-dd HH:mm:ss.SSS",
                          REGISTER_FIELDS, "reg", keep)


def order_time(text: Column) -> Column:
    """Order creation time: ISO local time with an offset (offset dropped, wall clock kept) or
    ``yyyy-MM-dd HH:mm:ss``; anything else is NULL."""
    iso = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})$")
    plain = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    local = F.when(iso, F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))).when(plain, text)
    return F.try_to_timestamp(local, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp")


def order_links(decoded: DataFrame, phone_key: int = PHONE_KEY) -> DataFrame:
    """Order record -> links of its first IP (18), address codes (15), restored phone (12) and address (16)."""
    m = (decoded.filter((F.col("topic") == "order") & F.col("_obj").isNotNull())
         .select(once(F.try_variant_get("_obj", "$", ORDER_SCHEMA)).alias("m")))
    pid = strip(F.col("m.profileId"))
    ips = strip(F.col("m.orderInfo.submittedIpAddress"))
    m = m.select(pid.alias("_pid"), order_time(F.col("m.creationDate")).alias("_t"), ips.alias("_ips"),
                 F.get(F.col("m.shippingGroups"), 0).getField("shippingGroupAddress").alias("g"),
                 F.size(F.col("m.shippingGroups")).alias("_groups"))
    m = m.filter(F.col("_pid").isNotNull() & (F.col("_pid") != "") & F.col("_ips").isNotNull() & (F.col("_ips") != "")
                 & (F.col("_groups") >= 1) & F.col("_t").isNotNull())
    code = F.concat(F.col("g.cityCode"), F.col("g.stateCode"), F.col("g.countyCode"), F.col("g.townCode"))
    fields = [(F.split(F.col("_ips"), ",").getItem(0), 18), (code, 15),
              (restore_phone(F.col("g.mobileNumber"), phone_key), 12), (F.col("g.address"), 16)]
    rows = m.select(*_attr_links(F.concat(F.lit("11"), F.col("_pid")), F.col("_t"), fields, "trade"))
    return _finish(rows, "trade")


def all_links(decoded: DataFrame) -> DataFrame:
    """Links of every topic, as one bag."""
    return login_links(decoded).unionByName(register_links(decoded)).unionByName(order_links(decoded))


def identifier_sets(decoded: DataFrame) -> DataFrame:
    """Per account (trimmed uid) of login and registration records: sorted distinct devices, phones and IPs."""
    m = (decoded.filter(F.col("topic").isin("login", "register") & F.col("_obj").isNotNull())
         .select(once(F.try_variant_get("_obj", "$", REGISTER_SCHEMA)).alias("m")))
    m = m.select(strip(F.col("m.uid")).alias("uid"), strip(F.col("m.id")).alias("d"),
                 strip(F.col("m.ph")).alias("p"), strip(F.col("m.ip")).alias("i"))
    m = m.filter(F.col("uid").isNotNull() & (F.col("uid") != ""))

    def distinct_sorted(c: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col(c) != "", F.col(c))))

    return m.groupBy("uid").agg(distinct_sorted("d").alias("devices"), distinct_sorted("p").alias("phones"),
                                distinct_sorted("i").alias("ips"))
