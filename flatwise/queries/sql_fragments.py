"""DuckDB SQL fragments shared by the `_sql` modules. They favour readability over performance."""

from collections.abc import Iterable, Mapping

from flatwise import vocabulary
from flatwise.schema import MEASURES, RAW_COLUMNS

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
NUMBER_PATTERN = "[0-9]+(?:[.,][0-9]+)?"
RAW_COLUMN_LIST = ", ".join(RAW_COLUMNS)


def literal(value: str | float | None) -> str:
    """Format a string, number or None as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return "NULL" if value is None else repr(value)


def for_each_column(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each column, replacing '@' with its name, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def union_over_columns(template: str, names: Iterable[str]) -> str:
    """Render a query template for each column and combine the queries with UNION ALL."""
    return for_each_column(f"({template})", names, " UNION ALL ")


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def strip(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def lookup_label(text: str, labels: Mapping, default: str | int | None = None) -> str:
    """Build SQL that maps the trimmed text to a label by exact match."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(label)}" for key, label in labels.items()
    )
    return f"CASE {strip(text)} {cases} ELSE {literal(default)} END"


def match_keyword(text: str, labels: Mapping, default: str | int | None = None) -> str:
    """Build SQL that labels the lowercased text by the first matching keyword in `labels`."""
    cases = " ".join(
        f"WHEN contains(lower({text}), {literal(keyword)}) THEN {literal(label)}"
        for keyword, label in labels.items()
    )
    return f"CASE {cases} ELSE {literal(default)} END"


def parse_number(text: str, pattern: str = NUMBER_PATTERN) -> str:
    """Build SQL that extracts the first number in the text."""
    return finite_or_null(
        f"TRY_CAST(replace(regexp_extract({text}, '{pattern}'), ',', '.') AS DOUBLE)"
    )


def parse_rooms(text: str) -> str:
    """Build SQL that parses a room count from a known phrase or the first integer."""
    return f"coalesce({match_keyword(text, vocabulary.ROOM_PHRASES)}, {parse_number(text, '[0-9]+')})"


def price(text: str, unit_in_trieu: int = 1000) -> str:
    """Build SQL that parses a price and converts it to the given unit (tỷ by default)."""
    unit_order = ("triệu", "nghìn", "ngàn", "đồng", "vnđ", "tỷ", "ty", "tr", "k", "đ")
    explicit_factor = match_keyword(
        text, {unit: vocabulary.UNIT_FACTORS[unit] for unit in unit_order}
    )
    factor = (
        f"coalesce({explicit_factor}, if({parse_number(text)} <= 300, 1000, 1))::DOUBLE"
    )
    return finite_or_null(f"{parse_number(text)} * ({factor} / {unit_in_trieu})")


def parse_simple_price(text: str) -> str:
    """Build SQL that parses a price in tỷ using the reconciliation pipeline's rules."""
    in_trieu = f"contains(lower({text}), 'triệu') OR {parse_number(text)} > 100"
    return f"({parse_number(text)} / if(NOT contains(lower({text}), 'tỷ') AND ({in_trieu}), 1000, 1))"


def parse_unit_price(text: str) -> str:
    """Build SQL that parses a listed unit price and converts it to triệu."""
    return finite_or_null(
        f"""CASE WHEN contains(lower({text}), 'tỷ') THEN {parse_number(text)} * 1000
                 WHEN contains(lower({text}), 'đ') THEN {parse_number(text)} / 1000
                 ELSE {parse_number(text)} END"""
    )


def extract_area_text(text: str) -> str:
    """Build SQL that extracts the area substring from a price string."""
    return f"regexp_extract(lower({text}), '-{WHITESPACE_PATTERN}*{NUMBER_PATTERN}{WHITESPACE_PATTERN}*m2')"


def split_address_tail(address: str) -> list[str]:
    """Build SQL for the last three parts of a comma-separated address, from right to left."""
    return [
        f"(CASE WHEN contains({address}, ',') THEN string_split({address}, ',')[-{n}] END)"
        for n in (1, 2, 3)
    ]


def parse_district(address: str) -> str:
    """Build SQL that resolves an address to a district using the alias mapping."""
    candidates = (
        match_keyword(text, vocabulary.DISTRICT_ALIASES)
        for text in (*split_address_tail(address), address)
    )
    return f"coalesce({', '.join(candidates)}, 'Khác')"


def fill_with_mode(name: str, table: str) -> str:
    """Build SQL that imputes a column's nulls with its mode in `table`."""
    return f"""coalesce({name}, (
        SELECT m.{name} FROM {table} m WHERE m.{name} IS NOT NULL
        GROUP BY m.{name} ORDER BY count(*) DESC, m.{name} LIMIT 1
    ))"""


def beyond_fences(name: str, table: str) -> str:
    """Build a predicate for values outside the column's 1.5 * IQR fences in `table`."""
    q1, q3 = (f"(SELECT quantile_cont({name}, {p}) FROM {table})" for p in (0.25, 0.75))
    margin = f"1.5 * ({q3} - {q1})"
    return f"coalesce({name} < {q1} - {margin} OR {name} > {q3} + {margin}, false)"


def far_from_mean(name: str, table: str) -> str:
    """Build a predicate for values over 1.5 sample standard deviations from the column mean."""
    stddev = f"(SELECT if(min({name}) < max({name}), stddev_samp({name}), NULL) FROM {table})"
    return f"coalesce(abs({name} - (SELECT avg({name}) FROM {table})) / {stddev} > 1.5, false)"


def outlier_filter_ctes(
    table: str, names: Iterable[str], is_outlier=beyond_fences
) -> str:
    """Build CTEs that remove outliers one column at a time. The final CTE is `screened`."""
    ctes = []
    for name in names:
        inlier_query = f"FROM {table} WHERE NOT {is_outlier(name, table)}"
        ctes.append(f"by_{name} AS MATERIALIZED ({inlier_query})")
        table = f"by_{name}"
    return ", ".join([*ctes, f"screened AS (FROM {table})"])


STANDARDIZED = "if(min(@) OVER () < max(@) OVER (), (@ - avg(@) OVER ()) / stddev_pop(@) OVER (), @ * 0)"
MIN_MAX_SCALED = (
    "(@ - min(@) OVER ()) / coalesce(nullif(max(@) OVER () - min(@) OVER (), 0), 1)"
)
LABEL_CODE = "(dense_rank() OVER (ORDER BY coalesce(@, 'nan')) - 1)"

# Parsed listings with NaN and infinite measures replaced by null.
TYPED_CTE = f"""typed AS (
    SELECT * REPLACE ({for_each_column(finite_or_null("@") + " AS @", MEASURES)}) FROM typed_listings
)"""

# Listings that meet the minimum price and unit price, with the derived analysis columns.
SALES_CTES = f"""{TYPED_CTE}, sales AS (
    SELECT *,
        gia_m2 * 1000 AS gia_m2_trieu,
        ln(1 + gia_m2 * 1000) AS log_gia_m2_trieu,
        ln(1 + gia) AS log_gia,
        if(gia >= 10, 'Luxury_Segment', 'Mass_Market') AS phan_khuc,
        if(phongngu > 4, 4, phongngu) AS phongngu_clipped,
        if(phongtam > 3, 3, phongtam) AS phongtam_clipped,
        if(phongngu = 0 AND dientich_m2 <> 0, 0, dientich_m2 / nullif(phongngu, 0)) AS dt_per_pn
    FROM typed WHERE gia >= 0.8 AND gia_m2 * 1000 >= 10 AND isfinite(gia_m2 * 1000)
)"""


def histogram_ctes(bins: int) -> str:
    """Build the `ranges`, `binned` and `histogram` CTEs over `points(name, x)`."""
    return f"""
    ranges AS (
        SELECT name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
            max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM points GROUP BY name
    ), binned AS (
        SELECT points.*, least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1})::INT AS bin_no
        FROM points JOIN ranges USING (name)
    ), histogram AS (
        SELECT name, bin_no, lo + bin_no * (hi - lo) / {bins} AS bin_low,
            lo + (bin_no + 1) * (hi - lo) / {bins} AS bin_high, count(x) AS n_rows
        FROM (SELECT *, unnest(range({bins}))::INT AS bin_no FROM ranges)
        LEFT JOIN binned USING (name, bin_no)
        GROUP BY ALL
    )"""
