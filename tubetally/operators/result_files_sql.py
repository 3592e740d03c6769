"""DuckDB SQL stating what importing trainers' result files returns."""

from tubetally.operators.result_files import TRAINER_NAMES, VALUES

_FIELDS = r"list_transform(string_split({}, ','), lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g'))"
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_TEXT = "coalesce(fields[list_position(header, '{}')], '')"


def _value(name: str) -> str:
    return f"TRY_CAST(nullif({_TEXT.format(name)}, '') AS DOUBLE)"


_FITS = " AND ".join(
    f"({_TEXT.format(name)} = '' OR lower({_TEXT.format(name)}) IN ('nan', 'inf', '-inf') OR regexp_matches({_TEXT.format(name)}, '{_DECIMAL}'))"
    for name in TRAINER_NAMES
)

RESULT_LINES = f"""
SELECT *, len(fields) = len(header) AND regexp_matches({_TEXT.format('epoch')}, '^[+-]?[0-9]+$')
          AND TRY_CAST({_TEXT.format('epoch')} AS INT) IS NOT NULL AND {_FITS} AS accepted
FROM (
  SELECT path, modification_time, line_no, line, {_FIELDS.format('line')} AS fields,
         first_value({_FIELDS.format('line')}) OVER (PARTITION BY path ORDER BY line_no) AS header
  FROM (SELECT path, modification_time, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS lines FROM result_files))
  WHERE regexp_matches(line, '\\S')
)
WHERE fields <> header
"""

IMPORT_TRAINING_RESULTS_SQL = f"""
SELECT path AS run_id, {_TEXT.format('epoch')}::INT AS epoch, modification_time AS logged_at,
       {', '.join(f'{_value(name)} AS {column}' for name, column in zip(TRAINER_NAMES, VALUES, strict=True))}
FROM ({RESULT_LINES}) WHERE accepted
QUALIFY row_number() OVER (PARTITION BY path, {_TEXT.format('epoch')}::INT ORDER BY line_no DESC) = 1
"""

REJECTED_RESULT_LINES_SQL = f"SELECT path, line_no, regexp_replace(line, '\\r$', '') AS line FROM ({RESULT_LINES}) WHERE NOT accepted"
