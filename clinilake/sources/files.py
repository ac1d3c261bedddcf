"""File readers: CSV, JSON documents, Parquet, keyed JSON and folders.

The loader lists a folder on the driver (file metadata only, as Spark's
own file index does) and returns one lazy scan per dataset. No rows are
read until a job runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that the CSV reader treats as a missing value when it is the whole
# field (the usual pandas missing-value tokens).
CSV_NA_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

READABLE_FORMATS = ("csv", "json", "parquet")

# A CSV file of more bytes is read by several tasks, if no record spans lines.
WHOLE_FILE_BYTES = 128 * 1024 * 1024

# A quoted field that ends on the line it began on.
CLOSED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|\r?\z)'

# A carriage return inside a line, or nothing but white space: read differently line by line.
UNCLEAR_LINE = r"\r(?!\z)|^[\x00-\x20]+\z"


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    multi_line: bool = True,
    na_tokens: tuple[str, ...] = CSV_NA_TOKENS,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read CSV with a header; fields equal to a missing-value token become NULL.

    Quoted fields may hold commas, doubled quotes and line breaks; outer
    spaces are kept. With no schema, types are inferred. Only text columns
    can hold the tokens.

    A quoted line break can only be told from the end of a record by reading
    the file from its start, in one task. So if a file has more than
    ``whole_file_bytes``, a first job looks for such breaks, and without any
    the files are read in parts.
    """
    multi_line = multi_line and not _large_with_a_record_per_line(spark, path, whole_file_bytes)
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", timestamp_format)
        .option("mode", "PERMISSIVE")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    tokens = list(na_tokens)
    return df.select(
        *[
            F.when(~F.col(f"`{f.name}`").isin(tokens), F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def _large_with_a_record_per_line(spark: SparkSession, path: str | list[str], whole_file_bytes: int) -> bool:
    """Whether a CSV file has more than ``whole_file_bytes``, and reading all files line by line gives the same records."""
    lines = spark.read.text(path, lineSep="\n")
    if lines.where(F.col("_metadata.file_size") > whole_file_bytes).isEmpty():
        return False
    line = F.col("value")
    open_field = line.contains('"') & F.regexp_replace(line, CLOSED_FIELD, "$1").contains('"')
    returns = line.endswith("\r")
    spans, mixed_ends = lines.agg(
        F.bool_or(open_field | line.rlike(UNCLEAR_LINE)), F.bool_or(returns) & ~F.bool_and(returns)
    ).first()
    return not (spans or mixed_ends)


def scan_json(spark: SparkSession, path: str | list[str], schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON documents, such as one pretty-printed array of records.

    A document spans many lines, so each file is read whole by one task;
    scale comes from many files.
    """
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str | list[str], schema: T.StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def scan_keyed_json(spark: SparkSession, path: str, value_schema: T.StructType | str, key_name: str = "test_name") -> DataFrame:
    """Read a JSON object keyed by name into one row per key.

    ``{"hba1c": {"unit": "%", ...}, ...}`` becomes rows of ``key_name``
    followed by the fields of ``value_schema`` (a struct type or the DDL
    of its fields). Each file holds one object and is read whole.
    """
    fields = value_schema.simpleString() if isinstance(value_schema, T.StructType) else f"struct<{value_schema}>"
    text = spark.read.option("wholetext", True).text(path)
    entries = text.select(F.explode(F.from_json("value", f"map<string,{fields}>")).alias(key_name, "v"))
    value_type = entries.schema["v"].dataType
    return entries.select(key_name, *[F.col(f"v.`{f.name}`").alias(f.name) for f in value_type.fields])


def scan_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None, partition_column: str = "test_name") -> DataFrame:
    """Read a partitioned Parquet folder, keeping partition values as text.

    The partition column is declared as a string in the read schema, so
    ``001`` or a date-like folder name is never turned into a number or a
    date, and outer spaces and case stay as written. Partition pruning
    still applies to filters on it.
    """
    if schema is None:
        found = spark.read.parquet(path).schema
        fields = [f for f in found.fields if f.name != partition_column]
        schema = T.StructType(fields + [T.StructField(partition_column, T.StringType())])
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_top_level_files(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    """(name, full path, length) of each file directly in ``folder``.

    Only file metadata is read, on the driver, as Spark's file index does.
    """
    fs, hpath = _hadoop_fs(spark, folder)
    out = []
    for st in fs.listStatus(hpath):
        if st.isFile():
            p = st.getPath()
            out.append((p.getName(), p.toString(), int(st.getLen())))
    return sorted(out)


def list_top_level(spark: SparkSession, folder: str) -> list[tuple[str, str, bool]]:
    """(name, full path, whether it is a folder) of each file, and each folder of part files, directly in ``folder``.

    A folder of part files is named like a file, as in ``labs.parquet``; other folders are left out.
    """
    fs, hpath = _hadoop_fs(spark, folder)
    found = [(st.getPath().getName(), st.getPath().toString(), st.isDirectory()) for st in fs.listStatus(hpath)]
    return sorted(f for f in found if not f[2] or file_format(f[0]) in READABLE_FORMATS)


def list_files_recursive(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    """(name, full path, length) of every file below ``folder``."""
    fs, hpath = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        out.append((p.getName(), p.toString(), int(st.getLen())))
    return sorted(out)


def dataset_name(file_name: str) -> str:
    """A dataset is named by the file name before its first dot."""
    return file_name.split(".", 1)[0]


def file_format(file_name: str) -> str | None:
    return file_name.rsplit(".", 1)[1].lower() if "." in file_name else None


def scan_file(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return scan_csv(spark, path)
    if fmt == "json":
        return scan_json(spark, path)
    if fmt == "parquet":
        return scan_parquet(spark, path)
    raise ValueError(f"unsupported format: {fmt}")


@dataclass
class DatasetCatalog:
    """Datasets found in a folder: lazy scans, plus one report row per file."""

    scans: dict[str, DataFrame] = field(default_factory=dict)
    rows: list[tuple] = field(default_factory=list)

    REPORT_SCHEMA = "dataset string, file_name string, format string, row_count bigint, error string"

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, self.REPORT_SCHEMA)


def load_datasets(
    spark: SparkSession, folder: str, count_rows: bool = True, names: tuple[str, ...] | None = None
) -> DatasetCatalog:
    """One lazy scan per CSV, JSON or Parquet file, or folder of such part files, at the top of ``folder``.

    Other extensions are skipped. A file that cannot be read is reported
    with its error instead of failing the run; when two files give the
    same dataset name, both are reported as errors and neither is loaded.
    The scans keep the schema they resolved, so later jobs skip inference.
    With ``names``, only those datasets are considered.
    """
    found = list_top_level(spark, folder)
    files = [
        (name, path, file_format(name))
        for name, path, _ in found
        if file_format(name) in READABLE_FORMATS and (names is None or dataset_name(name) in names)
    ]
    names_seen: dict[str, int] = {}
    for name, _, _ in files:
        names_seen[dataset_name(name)] = names_seen.get(dataset_name(name), 0) + 1
    catalog = DatasetCatalog()
    readable: list[tuple[str, str, str, str]] = []
    for name, path, fmt in files:
        ds = dataset_name(name)
        if names_seen[ds] > 1:
            catalog.rows.append((ds, name, fmt, None, f"dataset name {ds!r} is given by more than one file"))
            continue
        try:
            df = scan_file(spark, path, fmt)
            df.schema
        except Exception as exc:  # a broken file is reported, not fatal
            catalog.rows.append((ds, name, fmt, None, _first_line(exc)))
            continue
        catalog.scans[ds] = df
        readable.append((ds, name, fmt, path))
    folders = {path for _, path, is_folder in found if is_folder}
    counts = _row_counts(spark, [r for r in readable if r[3] not in folders]) if count_rows else {}
    if count_rows:
        counts |= {path: _count_one(spark, path, fmt) for _, _, fmt, path in readable if path in folders}
    for ds, name, fmt, path in readable:
        n = counts.get(path)
        if isinstance(n, Exception):
            catalog.scans.pop(ds, None)
            catalog.rows.append((ds, name, fmt, None, _first_line(n)))
        else:
            catalog.rows.append((ds, name, fmt, n, None))
    return catalog


def _first_line(exc: Exception) -> str:
    text = str(exc).strip()
    return (text.splitlines()[0] if text else type(exc).__name__)[:1000]


def _count_one(spark: SparkSession, path: str, fmt: str):
    try:
        return scan_file(spark, path, fmt).count()
    except Exception as exc:  # a broken file is reported, not fatal
        return exc


def _row_counts(spark: SparkSession, readable: list[tuple[str, str, str, str]]) -> dict:
    """Rows per file. Parquet files (all at one folder's top level, so their
    names differ) are counted together in one job from their row-group
    metadata, keyed by ``_metadata.file_name``; other formats, and every
    file when that job fails, are counted one by one."""
    out: dict = {}
    parquet = [path for _, _, fmt, path in readable if fmt == "parquet"]
    if parquet:
        try:
            rows = (
                spark.read.parquet(*parquet)
                .select(F.col("_metadata.file_name").alias("n"))
                .groupBy("n")
                .count()
                .collect()
            )
            by_name = {r["n"]: r["count"] for r in rows}
            for path in parquet:
                out[path] = by_name.get(path.rsplit("/", 1)[-1], 0)
        except Exception:
            for path in parquet:
                out[path] = _count_one(spark, path, "parquet")
    for _, _, fmt, path in readable:
        if fmt != "parquet":
            out[path] = _count_one(spark, path, fmt)
    return out
