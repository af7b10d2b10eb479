"""DuckDB SQL fragments for the reference queries that check the Spark jobs.

The jobs' modules compose these into one reference SQL text per job (the
``*_SQL`` constants beside each job).  They run in DuckDB over the tables of a
data folder registered as views under their table names, and state each
result independently of the Spark code: windows and plain aggregates instead
of the jobs' operators.
"""

from __future__ import annotations

# White space at both ends, a trailing carriage return included.
_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
WHOLE_RE = r"[+-]?[0-9]+(\.0*)?"


def strip(x: str) -> str:
    return _STRIP.format(x=x)


def fields(x: str) -> str:
    """Comma-split fields of ``x`` (1-based list)."""
    return f"string_split({x}, ',')"


def trimmed_fields(x: str) -> str:
    return f"list_transform(string_split({x}, ','), lambda f: {strip('f')})"


def decimal(x: str) -> str:
    """Finite double from text, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{DECIMAL_RE}') AND isfinite(TRY_CAST({x} AS DOUBLE)) "
        f"THEN TRY_CAST({x} AS DOUBLE) END)"
    )


def whole(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{WHOLE_RE}') THEN TRY_CAST(regexp_replace({x}, '\\.0*$', '') AS BIGINT) END)"


def leading_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def file_name(path: str) -> str:
    return f"url_decode(regexp_extract({path}, '[^/]*$'))"


def stem(path: str) -> str:
    return f"regexp_replace({file_name(path)}, '\\.csv$', '')"


def month_text(x: str) -> str:
    return f"strftime({x}, '%Y-%m')"


def bench_months(code: str | None = "RHPI_NSA", name: str = "bench") -> str:
    """CTE ``name(series_code, month, value)``: one value per series and month, latest date then highest value."""
    where = f"AND series_code = '{code}'" if code else ""
    return f"""{name} AS (
  SELECT series_code, month, value FROM (
    SELECT series_code, CAST(date_trunc('month', observation_date) AS DATE) AS month, value,
           row_number() OVER (PARTITION BY series_code, date_trunc('month', observation_date)
                              ORDER BY observation_date DESC, value DESC) AS rn
    FROM home_price_index WHERE value IS NOT NULL {where}) WHERE rn = 1)"""


MONTHLY_CTE = """monthly AS (
  SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month, CASE WHEN min(close) = max(close) THEN min(close) ELSE avg(close) END AS m
  FROM daily_prices WHERE trade_date IS NOT NULL AND isfinite(close)
  GROUP BY 1, 2)"""


def pearson_select(keys: str, src: str, min_pairs: int | None = None, drop_flat: bool = False) -> str:
    having = []
    if min_pairs is not None:
        having.append(f"count(*) >= {min_pairs}")
    if drop_flat:
        having.append("var_pop(x) * var_pop(y) > 0")
    having_sql = f"HAVING {' AND '.join(having)}" if having else ""
    return f"""SELECT {keys}, count(*) AS months_correlated,
       CASE WHEN var_pop(x) * var_pop(y) <> 0 THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END
         AS pearson_correlation
FROM {src} GROUP BY {keys} {having_sql}"""


JOIN_FIRST_PAIRS_CTES = f"""{MONTHLY_CTE},
{bench_months()},
joined AS (SELECT m.ticker, m.month, m.m, b.value AS b FROM monthly m JOIN bench b USING (month)),
changes AS (
  SELECT ticker, month,
         (m - lag(m) OVER w) / NULLIF(lag(m) OVER w, 0) AS x,
         (b - lag(b) OVER w) / NULLIF(lag(b) OVER w, 0) AS y
  FROM joined WINDOW w AS (PARTITION BY ticker ORDER BY month)),
pairs AS (SELECT * FROM changes WHERE x IS NOT NULL AND y IS NOT NULL)"""

JOIN_FIRST_CTES = f"""{JOIN_FIRST_PAIRS_CTES},
join_first AS ({pearson_select('ticker', 'pairs', 12)})"""


def lag_first_ctes(monthly: str = "monthly", bench: str = "bench") -> str:
    """CTEs ``lagged, steps, lag_first`` over a monthly CTE ``(ticker, month, m)`` and a bench CTE."""
    return f"""lagged AS (
  SELECT ticker, month, m, lag(month) OVER w AS pm, lag(m) OVER w AS mp
  FROM {monthly} WINDOW w AS (PARTITION BY ticker ORDER BY month)),
steps AS (
  SELECT l.ticker, l.month, (l.m - l.mp) / l.mp AS x, (b.value - bp.value) / bp.value AS y
  FROM lagged l JOIN {bench} b ON b.month = l.month JOIN {bench} bp ON bp.month = l.pm
  WHERE l.pm IS NOT NULL AND l.mp <> 0 AND bp.value <> 0),
lag_first AS ({pearson_select('ticker', 'steps', 12, drop_flat=True)})"""


DAILY_VALID_CTE = """valid AS (
  SELECT ticker AS series, CAST(trade_date AS DATE) AS day, adj_close AS price
  FROM daily_prices WHERE trade_date IS NOT NULL AND isfinite(adj_close) AND adj_close > 0)"""


def returns_ctes(valid_cte: str = DAILY_VALID_CTE) -> str:
    """CTEs ``valid, month_end, returns`` from a ``valid(series, day, price)`` CTE."""
    return f"""{valid_cte},
month_end AS (
  SELECT series, month, price FROM (
    SELECT series, CAST(date_trunc('month', day) AS DATE) AS month, price,
           row_number() OVER (PARTITION BY series, date_trunc('month', day) ORDER BY day DESC, price DESC) AS rn
    FROM valid) WHERE rn = 1),
returns AS (
  SELECT series, month, ret AS return_pct FROM (
    SELECT series, month, (price - lag(price) OVER w) / lag(price) OVER w * 100 AS ret,
           lag(price) OVER w AS prev
    FROM month_end WINDOW w AS (PARTITION BY series ORDER BY month)) WHERE prev IS NOT NULL)"""


RETURNS_CTES = returns_ctes()


def exact_fences_ctes(src: str = "returns", col: str = "return_pct") -> str:
    """CTEs ``ranked, quartiles, fences``: discrete quartiles by cumulative counts, then 1.5 IQR fences."""
    return f"""ranked AS (
  SELECT {col} AS v, count(*) OVER (ORDER BY {col} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER () AS n
  FROM {src}),
quartiles AS (
  SELECT min(v) FILTER (WHERE cum >= 0.25 * n) AS q1, min(v) FILTER (WHERE cum >= 0.75 * n) AS q3 FROM ranked),
fences AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM quartiles)"""


def comparison_ctes(valid_cte: str = DAILY_VALID_CTE) -> str:
    """CTEs from valid prices to ``trimmed``, ``growth``, ``idx`` and ``comparison``."""
    return f"""{returns_ctes(valid_cte)},
{exact_fences_ctes()},
trimmed AS (SELECT r.* FROM returns r, fences f WHERE r.return_pct BETWEEN f.lo AND f.hi),
avg_month AS (SELECT month, avg(return_pct) AS avg_return FROM trimmed GROUP BY month),
growth AS (
  SELECT month, avg_return, 1 + avg_return / 100 AS multiplier,
         product(1 + avg_return / 100) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cum_growth
  FROM avg_month),
idx AS (
  SELECT g.month, g.avg_return, g.cum_growth / b.cum_growth * 100 AS stock_index
  FROM growth g, (SELECT cum_growth FROM growth WHERE month = DATE '2000-01-01') b),
{bench_months('RHPI_SA', 'sa')},
sa_rebased AS (
  SELECT s.month, s.value / b.value * 100 AS housing_index
  FROM sa s, (SELECT value FROM sa WHERE month = DATE '2000-01-01') b),
comparison AS (SELECT i.month, i.stock_index, s.housing_index FROM idx i JOIN sa_rebased s USING (month))"""


TRIMMED_CTES = f"""{RETURNS_CTES},
{exact_fences_ctes()},
trimmed AS (SELECT r.* FROM returns r, fences f WHERE r.return_pct BETWEEN f.lo AND f.hi)"""

INDEX_CTES = comparison_ctes()
COMPARISON_CTES = INDEX_CTES


def asset_lines(source: str = "price_lines", benchmark_file: str = "RHPI_NSA.csv") -> str:
    return f"(SELECT * FROM {source} WHERE {file_name('file_path')} <> '{benchmark_file}')"


def positional_rules_cte(name: str = "judged") -> str:
    """CTE judging every asset line by the positional ingest rules."""
    t = strip("line")
    f = fields(t)
    first = strip(f"{f}[1]")
    close_t = strip(f"{f}[3]")
    return f"""{name} AS (
  SELECT file_path, line_no, {stem('file_path')} AS ticker, {first} AS first, {decimal(close_t)} AS close,
    CASE WHEN {t} = '' THEN 'blank'
         WHEN lower({first}) = 'date' THEN 'header'
         WHEN len({f}) < 3 THEN 'short'
         WHEN {close_t} = '' THEN 'no_close'
         WHEN {decimal(close_t)} IS NULL THEN 'bad_close'
         WHEN {leading_date(first)} IS NULL THEN 'bad_date'
    END AS reason
  FROM {asset_lines()})"""


HEADER_NAMES = (("Date", "date"), ("Adj Close", "adj_close"), ("Close", "close"), ("High", "high"),
                ("Low", "low"), ("Open", "open"), ("Volume", "volume"))


def by_header_cte(name: str = "aligned") -> str:
    """CTE of later asset lines with their trimmed fields and header positions (``p_<col>``)."""
    hdr = f"list_transform(string_split(regexp_replace({strip('line')}, '^' || chr(65279), ''), ','), lambda f: {strip('f')})"
    pos = ", ".join(f"list_position(h, '{n}') AS p_{c}" for n, c in HEADER_NAMES)
    return f"""headers AS (SELECT file_path, {hdr} AS h FROM {asset_lines()} WHERE line_no = 1),
header_pos AS (SELECT file_path, {pos} FROM headers),
{name} AS (
  SELECT l.file_path, l.file_modified, l.line_no, l.line, {trimmed_fields('l.line')} AS fs, hp.*
  FROM {asset_lines()} l JOIN header_pos hp USING (file_path) WHERE l.line_no > 1)"""


def named(col: str) -> str:
    return f"fs[p_{col}]"
