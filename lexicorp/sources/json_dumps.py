"""Reading extracted article dumps given as JSON.

* Article files: JSON Lines in nested day/partition folders, names starting
  ``wiki_``.  They are read recursively with a fixed schema; a malformed line
  becomes a quarantine row (file path and raw line) instead of failing the job.
* Sectioned dumps: ``*.json`` files that hold either one object per line or
  one indented JSON array.  Each file's first non-blank byte tells which;
  the two kinds are read with the matching JSON mode, and a file that is
  neither, or whose content does not parse, is reported.
* Any other records: all files that match a path pattern, with the fields and
  types that the records themselves have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicorp.functions.names import distinct_names, with_distinct_fields
from lexicorp.session import fresh_folder
from lexicorp.sources.fingerprint import hadoop_fs, file_listing
from lexicorp.sources.tables import ARTICLE_COLUMNS, ARTICLES_SCHEMA, SECTIONS_SCHEMA

CORRUPT = "_corrupt_record"
#: The same, and the file of a record, where the fields are unknown; no record is expected to have fields of these names.
UNPARSED, SOURCE_FILE = "_lexicorp_unparsed", "_lexicorp_file"


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def ingest_article_files(spark: SparkSession, root: str, table_path: str, quarantine_path: str,
                         file_prefix: str = "wiki_") -> tuple[DataFrame, DataFrame]:
    """Parse every ``<file_prefix>*`` file under ``root`` into a Parquet corpus table.

    Returns (corpus, quarantine) as read back from the two written tables.
    """
    parsed = (
        spark.read.schema(_with_corrupt(ARTICLES_SCHEMA))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"{file_prefix}*")
        .json(root)
        .withColumn("file_path", F.input_file_name())
    )
    # Materialize once: the parsed rows feed both outputs, and queries over raw JSON
    # may not select the corrupt-record column alone.
    staged = f"{table_path}_parsed"
    parsed.write.mode("errorifexists").parquet(staged)
    rows = spark.read.parquet(staged)
    rows.where(F.col(CORRUPT).isNull()).select(*ARTICLE_COLUMNS).write.mode("errorifexists").parquet(table_path)
    rows.where(F.col(CORRUPT).isNotNull()).select("file_path", F.col(CORRUPT).alias("raw_line")).write.mode(
        "errorifexists"
    ).parquet(quarantine_path)
    return spark.read.parquet(table_path), spark.read.parquet(quarantine_path)


def _first_byte(spark: SparkSession, path: str) -> str:
    fs, hpath = hadoop_fs(spark, path)
    stream = fs.open(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path))
    try:
        while chunk := bytes(stream.readNBytes(1 << 16)):
            text = chunk.removeprefix(b"\xef\xbb\xbf").lstrip()  # a byte-order mark may come first
            if text:
                return chr(text[0])
        return ""
    finally:
        stream.close()


def ingest_section_files(spark: SparkSession, folder: str, suffix: str = ".json") -> tuple[DataFrame, DataFrame]:
    """Read line-delimited and array ``*.json`` files into (sections, report).

    ``report`` lists (file_path, problem) for files that are neither kind or
    hold content that does not parse; their good rows are still returned.
    Both are written below the work folder.
    """
    files = [p for p, _, _ in file_listing(spark, folder) if p.endswith(suffix)]
    kinds = {p: _first_byte(spark, p) for p in files}
    lines = [p for p, k in kinds.items() if k == "{"]
    arrays = [p for p, k in kinds.items() if k == "["]
    other = [p for p, k in kinds.items() if k not in ("{", "[")]
    schema = _with_corrupt(SECTIONS_SCHEMA)
    parts = []
    for paths, multiline in ((lines, False), (arrays, True)):
        if paths:
            parts.append(
                spark.read.schema(schema)
                .option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", CORRUPT)
                .option("multiLine", str(multiline).lower())
                .json(paths)
                .withColumn("file_path", F.input_file_name())
            )
    cols = [f.name for f in SECTIONS_SCHEMA.fields]
    if parts:
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    else:
        rows = spark.createDataFrame([], schema.add(T.StructField("file_path", T.StringType())))
    out = fresh_folder(spark, "section_dump")
    rows.write.parquet(f"{out}/parsed")
    rows = spark.read.parquet(f"{out}/parsed")
    sections = rows.where(F.col(CORRUPT).isNull()).select(*cols)
    bad = rows.where(F.col(CORRUPT).isNotNull()).select("file_path", F.lit("content does not parse").alias("problem")).distinct()
    unknown = spark.createDataFrame([(p, "not a JSON array or JSON Lines file") for p in other], "file_path string, problem string")
    bad.unionByName(unknown).write.parquet(f"{out}/report")
    return sections, spark.read.parquet(f"{out}/report")


def ingest_records(spark: SparkSession, pattern: str, folder: str, multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse the JSON records of every file that matches ``pattern`` into the Parquet table ``<folder>/records``.

    The table has every field that any record has; a record without the field
    has null there.  Whole numbers are ``bigint``, other numbers ``double``, and
    text stays as written, even where it looks like a number or a time.  A field
    that is null everywhere is a string, and so is one that holds text in some
    records and something else in others.  Fields whose names differ only in case
    both survive, the later one with a number added.

    ``multi_line`` reads files that hold one record or one array of records over
    several lines; otherwise a record is a line.  Returns the table and the
    quarantine ``file_path, raw_line`` of what does not parse.  A pattern that no
    file matches is an error.  The files are read twice, first for the types.
    """
    # Spark tells fields apart by case only if the session does, so a session of its own reads them.
    reader = spark.newSession()
    reader.conf.set("spark.sql.caseSensitive", "true")
    parsed = (
        reader.read.option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", UNPARSED)
        .option("multiLine", str(multi_line).lower())
        .option("inferTimestamp", "false")
        .option("recursiveFileLookup", "true")  # folders named like day=1 add no field
        .json(pattern)
    )
    if set(parsed.columns) <= {UNPARSED}:  # no line is a record, and Spark does not return bad lines alone
        parsed = reader.read.text(pattern, wholetext=multi_line, recursiveFileLookup=True).where("trim(value) <> ''").toDF(UNPARSED)
    names = distinct_names(parsed.columns)
    fields = [n for n in names if n != UNPARSED]
    rows = parsed.toDF(*names).select(
        *[F.col(f"`{n}`").cast(with_distinct_fields(f.dataType)).alias(n) for n, f in zip(names, parsed.schema.fields, strict=True)],
        F.input_file_name().alias(SOURCE_FILE),
    )
    if UNPARSED in names:  # both results come from one parse
        rows.write.parquet(f"{folder}/parsed")
        rows = spark.read.parquet(f"{folder}/parsed")
    else:
        rows = rows.withColumn(UNPARSED, F.lit(None).cast("string"))
    rejects = rows.where(F.col(UNPARSED).isNotNull())
    rejects.select(F.col(SOURCE_FILE).alias("file_path"), F.col(UNPARSED).alias("raw_line")).write.parquet(f"{folder}/quarantine")
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    if not fields:
        return spark.createDataFrame([], T.StructType()), quarantine
    rows.where(F.col(UNPARSED).isNull()).select(*[f"`{n}`" for n in fields]).write.parquet(f"{folder}/records")
    return spark.read.parquet(f"{folder}/records"), quarantine
