"""SQL for the expected price statistics. The models are tested for accuracy instead."""

from tickfold.queries.common_sql import MONTH, latest_rows_sql

_CLOSES = f"""
closes AS (
    SELECT instrument_id, trade_date, close_price, CAST(close_price AS DOUBLE) AS price
    FROM ({latest_rows_sql("instrument_daily")}) WHERE close_price > 0)"""

_INSTRUMENT_DATE_WINDOW = "PARTITION BY instrument_id ORDER BY trade_date"

ADJUSTED_CLOSES = f"""
WITH {_CLOSES},
splits AS (SELECT * FROM ({latest_rows_sql("equity_daily")}) WHERE split_factor > 0),
factors AS (
    SELECT c.instrument_id, c.trade_date, c.close_price, price,
        coalesce(product(CAST(split_factor AS DOUBLE)), 1) AS factor
    FROM closes c LEFT JOIN splits s
        ON s.instrument_id = c.instrument_id AND s.trade_date > c.trade_date
    GROUP BY ALL)
SELECT instrument_id, trade_date, close_price, factor, price / factor AS adjusted_close,
    price / factor / lag(price / factor) OVER ({_INSTRUMENT_DATE_WINDOW}) AS growth
FROM factors
"""

ROLLING_STATISTICS = f"""
WITH {_CLOSES},
moves AS (SELECT *, ln(price / lag(price) OVER ({_INSTRUMENT_DATE_WINDOW})) AS move FROM closes)
SELECT instrument_id, trade_date, close_price,
    CASE WHEN count(price) OVER recent = 20 THEN avg(price) OVER recent END AS mean_20,
    CASE WHEN count(move) OVER recent = 20 THEN stddev_samp(move) OVER recent END AS volatility_20,
    price / max(price) OVER ({_INSTRUMENT_DATE_WINDOW}) AS peak_ratio
FROM moves WINDOW recent AS ({_INSTRUMENT_DATE_WINDOW} ROWS 19 PRECEDING)
"""

MOST_TRADED = f"""
WITH monthly AS (
    SELECT instrument_id, {MONTH} AS trade_month, CAST(sum(turnover) AS DECIMAL(30,2)) AS turnover
    FROM ({latest_rows_sql("instrument_daily")}) WHERE turnover IS NOT NULL GROUP BY ALL)
SELECT trade_month, sector,
    CAST(row_number() OVER (PARTITION BY trade_month, sector ORDER BY turnover DESC, instrument_id)
        AS INTEGER) AS place,
    instrument_id, ticker, turnover
FROM monthly JOIN equity ON id = instrument_id QUALIFY place <= 10
"""

FUTURES_BASIS = """
WITH closes AS (
    SELECT instrument_id, trade_date, close_price FROM instrument_daily WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY id DESC) = 1
        AND close_price > 0),
futures AS (
    SELECT id AS future_id, trade_date, equity_id, close_price AS future_close
    FROM closes JOIN equity_future ON id = instrument_id WHERE equity_id IN (SELECT id FROM equity))
SELECT futures.*, closes.trade_date AS equity_date, close_price AS equity_close,
    CAST(future_close - close_price AS DECIMAL(19,2)) AS basis
FROM futures
ASOF LEFT JOIN closes ON equity_id = instrument_id AND futures.trade_date >= closes.trade_date
"""
