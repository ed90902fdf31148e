"""Quote payload decoding and encoding.

A quote message value is UTF-8 JSON: an array of quote objects of which only
element 0 is read, and in it only ``StockSymbol``, ``LastTradePrice`` and
``LastTradeTime``. Decoding is a chain of built-in expressions so that it
runs inside the JVM for tables and streams alike.

Reject reasons, first match wins:

* ``bad_payload``   -- null value, invalid UTF-8, not a standard JSON array
  (double quotes only), or no object at element 0;
* ``missing_price`` -- ``LastTradePrice`` absent or JSON null;
* ``bad_price``     -- the price text, trimmed of spaces, is not a decimal
  numeral with optional sign and exponent, or is NaN, infinite, or of
  magnitude 10^12 or more.

Prices are rounded half up to six decimals (``DECIMAL(18,6)``). A payload
rejected as ``bad_payload`` yields no symbol and no trade time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

# The three members of element 0 that consumers read.
QUOTE_MEMBERS = ("StockSymbol", "LastTradePrice", "LastTradeTime")

QUOTE_PAYLOAD_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(name, T.StringType()) for name in QUOTE_MEMBERS]))

# Standard JSON only: no single quotes, no bare NaN/Infinity tokens.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}

# Decimal numeral with optional sign and exponent, such as 12, -0.5, .5, 1e3.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# JSON text that opens an array (standard JSON whitespace allowed first).
ARRAY_START = r"^[ \t\r\n]*\["

# A price of ten digits or more written as a JSON number.
BARE_PRICE = r'"LastTradePrice"\s*:\s*-?[0-9.]{10}'

PRICE_TYPE = "decimal(18,6)"
SUM_TYPE = "decimal(28,6)"

BAD_PAYLOAD = "bad_payload"
MISSING_PRICE = "missing_price"
BAD_PRICE = "bad_price"


def utf8_text(value: Column) -> Column:
    """Bytes decoded as UTF-8, or null when null or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def decode_quotes(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode quote messages into symbol, price, trade time and reject reason.

    ``messages`` carries at least ``value``; the columns in ``keep`` (default:
    topic, partition, offset, timestamp where present) are passed through.
    The JSON text is parsed once: element 0 comes out of a generator, so
    filters placed later do not copy the parse.
    """
    if keep is None:
        keep = [c for c in ("topic", "partition", "offset", "timestamp") if c in messages.columns]
    text = messages.select(*keep, utf8_text(F.col("value")).alias("_text"))
    first = text.select(
        *keep,
        F.col("_text").rlike(ARRAY_START).alias("_is_array"),
        F.when(F.col("_text").rlike(BARE_PRICE), F.try_variant_get(
            F.try_parse_json("_text"), "$[0].LastTradePrice", "string")).alias("_number"),
        F.explode_outer(F.slice(F.from_json("_text", QUOTE_PAYLOAD_SCHEMA, STRICT_JSON_OPTIONS), 1, 1))
        .alias("_q"))
    # Unquoted numbers pass through a double in from_json; the exact digits come from the variant.
    price_text = F.trim(F.coalesce("_number", F.col("_q.LastTradePrice")))
    staged = first.select(
        *keep, "_is_array", "_q",
        F.when(price_text.rlike(DECIMAL_NUMERAL), price_text.try_cast(PRICE_TYPE)).alias("_num"))
    reason = (F.when(F.col("_is_array").isNull() | ~F.col("_is_array") | F.col("_q").isNull(), F.lit(BAD_PAYLOAD))
              .when(F.col("_q.LastTradePrice").isNull(), F.lit(MISSING_PRICE))
              .when(F.col("_num").isNull(), F.lit(BAD_PRICE)))
    readable = F.col("_is_array") & F.col("_q").isNotNull()
    return staged.select(
        *keep,
        F.when(readable, F.col("_q.StockSymbol")).alias("symbol"),
        F.when(reason.isNull(), F.col("_num")).alias("price"),
        F.when(readable, F.col("_q.LastTradeTime")).alias("trade_time"),
        reason.alias("reject_reason"))


def quote_value(symbol: Column, price: Column, trade_time: Column) -> Column:
    """Quote payload bytes: ``[{"StockSymbol":S,"LastTradePrice":P,"LastTradeTime":T}]``.

    The price is written as a JSON string with six decimals, or JSON null.
    ``to_json`` keeps the members in this order and escapes strings.
    """
    element = F.struct(
        symbol.alias("StockSymbol"),
        F.when(price.isNotNull(), price.cast(PRICE_TYPE).cast("string")).alias("LastTradePrice"),
        trade_time.alias("LastTradeTime"))
    return F.to_json(F.array(element), {"ignoreNullFields": "false"}).cast("binary")


# Reference SQL (DuckDB) for the distinct decoded quote messages of a
# ``quote_topic`` view; tests compare ``decode_quotes`` with it. Text after the
# closing bracket is dropped before validation and any non-object element
# rejects the payload, as Spark's parser does.
DECODED_QUOTES_SQL = r"""
WITH msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM quote_topic
), txt AS (
  SELECT *, regexp_replace(try(decode(value)), '\][^\]]*$', ']') AS t FROM msg
), js AS (
  SELECT *, CASE WHEN t IS NOT NULL AND regexp_matches(t, '^[ \t\r\n]*\[') AND json_valid(t) THEN t END AS jt
  FROM txt
), jv AS (
  SELECT *,
    coalesce(CASE WHEN jt IS NOT NULL THEN json_type(jt) = 'ARRAY' AND json_array_length(jt) > 0
      AND json_type(jt, '$[0]') = 'OBJECT'
      AND list_bool_and(list_transform(json_extract(jt, '$[*]'),
                                       lambda x: json_type(x) IN ('OBJECT', 'NULL'))) END, false) AS ok
  FROM js
), el AS (
  SELECT *,
    CASE WHEN ok THEN json_extract(jt, '$[0].LastTradePrice') END AS pj,
    CASE WHEN ok THEN json_extract_string(jt, '$[0].StockSymbol') END AS symbol,
    CASE WHEN ok THEN json_extract_string(jt, '$[0].LastTradeTime') END AS trade_time
  FROM jv
), pr AS (
  SELECT *,
    CASE WHEN json_type(pj) = 'VARCHAR' THEN trim(json_extract_string(pj, '$'), ' ')
         WHEN json_type(pj) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN trim(pj::VARCHAR, ' ')
    END AS ptxt
  FROM el
), num AS (
  SELECT *,
    CASE WHEN regexp_full_match(ptxt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(ptxt AS DECIMAL(18,6)) END AS n
  FROM pr
)
SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", symbol,
  CASE WHEN ok AND pj IS NOT NULL AND json_type(pj) <> 'NULL' THEN n END AS price,
  trade_time,
  CASE WHEN NOT ok THEN 'bad_payload'
       WHEN pj IS NULL OR json_type(pj) = 'NULL' THEN 'missing_price'
       WHEN n IS NULL THEN 'bad_price' END AS reject_reason
FROM num
"""

# Reference SQL (DuckDB): distinct valid quote messages.
VALID_QUOTES_SQL = f"SELECT * FROM ({DECODED_QUOTES_SQL}) WHERE reject_reason IS NULL"
