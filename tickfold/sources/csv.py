"""Read and write CSV deliveries of a wide table, using a dialect that round-trips any string.

Fields are quoted as in RFC 4180 and never trimmed. An empty field is null and ``""`` is an empty
string, so no literal, not even NULL, is reserved as a null marker.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    from_csv,
    inline,
    lit,
    lower,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from tickfold.functions.parsing import parse_date
from tickfold.functions.text import TIMESTAMP_FORMAT_OPTIONS, column
from tickfold.operators.scratch import ScratchSpace
from tickfold.sources.csv_records import read_records
from tickfold.sources.parquet import list_files

ERROR_COLUMN = "_fault"
RAW_RECORD_COLUMN = "_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Delivery:
    """A folder of CSV files that share the same header, uniquely identified by ``name``.

    CRLF line endings are detected from the header, so ``line_end`` need not specify them.
    """

    name: str
    folder: str
    line_end: str = "\n"

    def write(self, df: DataFrame) -> None:
        """Write the DataFrame to the delivery folder as CSV."""
        df.write.options(
            **_CSV_OPTIONS, **TIMESTAMP_FORMAT_OPTIONS, lineSep=self.line_end
        ).csv(self.folder)

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str,
        scratch: ScratchSpace | None = None,
    ) -> DataFrame:
        """Read the columns named in the header and cast them to their types in ``schema``.

        ``_fault`` is null for a valid record. Otherwise it describes the error, and ``_record``
        holds the raw record. Materialize the result before selecting from it: Spark only detects
        a wrong field count when it reads all columns.

        Small files are read by one task each. If any file exceeds Spark's maximum partition size,
        :mod:`tickfold.sources.csv_records` reads the same records in splits, using ``scratch``.
        """
        # The parser maps empty fields to nullValue; a unique sentinel keeps "" distinct from null.
        csv_options = {
            **_CSV_OPTIONS,
            "nullValue": uuid4().hex,
            "columnNameOfCorruptRecord": RAW_RECORD_COLUMN,
        }

        def create_reader(line_sep: str):
            return spark.read.options(**csv_options, lineSep=line_sep, multiLine=True)

        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        line_sep = self.line_end
        first_line = spark.read.text(self.folder, lineSep=line_sep).first()
        if line_sep == "\n" and first_line and first_line.value.endswith("\r"):
            line_sep = "\r\n"
        header = create_reader(line_sep).csv(self.folder).columns
        undeclared_columns = [name for name in header if name not in schema.names]
        if undeclared_columns:
            raise ValueError(
                f"Delivery {self.name} has columns without a type: {undeclared_columns}"
            )

        raw_schema = StructType(
            [StructField(name, StringType()) for name in (*header, RAW_RECORD_COLUMN)]
        )
        if self._has_large_file(spark):
            records_df = read_records(
                spark, scratch or ScratchSpace(spark, "csv"), self.folder, line_sep
            )
            raw_df = _fields(records_df, raw_schema, csv_options)
        else:
            raw_df = create_reader(line_sep).csv(
                self.folder, raw_schema, enforceSchema=False
            )
        typed_columns = {
            name: _try_cast_lossless(column(name), schema[name].dataType)
            for name in header
        }
        cast_errors = [
            when(column(name).isNotNull() & value.isNull(), f"unreadable {name}")
            for name, value in typed_columns.items()
        ]
        error = coalesce(
            when(col(RAW_RECORD_COLUMN).isNotNull(), "wrong number of fields"),
            *cast_errors,
        )
        raw_record = coalesce(RAW_RECORD_COLUMN, to_json(struct(*map(column, header))))
        return raw_df.withColumn(ERROR_COLUMN, error).select(
            *[value.alias(name) for name, value in typed_columns.items()],
            ERROR_COLUMN,
            when(col(ERROR_COLUMN).isNotNull(), raw_record).alias(RAW_RECORD_COLUMN),
        )

    def _has_large_file(self, spark: SparkSession) -> bool:
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        return (
            not list_files(spark, [self.folder])
            .where(col("bytes") > max_partition_bytes)
            .isEmpty()
        )


def _fields(
    records_df: DataFrame, raw_schema: StructType, csv_options: dict
) -> DataFrame:
    """The fields of the records below the headers. A file with another header fails the job."""
    parsed = from_csv(
        "record",
        raw_schema.toDDL(),
        {key: str(value) for key, value in csv_options.items()},
    )
    names = raw_schema.names[:-1]
    fields = col("fields")
    actual_header = array([lower(fields[name]) for name in names])
    header_matches = fields[RAW_RECORD_COLUMN].isNull() & actual_header.eqNullSafe(
        lit([name.lower() for name in names])
    )
    header_error = raise_error(format_string("%s has another header", "file"))
    # Unlike a filter, a generator drops the headers without parsing each record a second time.
    data_rows = when(~col("is_header"), array(fields)).when(
        ~header_matches, header_error
    )
    parsed_df = records_df.withColumn("fields", parsed)
    parsed_df = parsed_df.select(col("record").alias("_written"), inline(data_rows))
    corrupt_record = when(col(RAW_RECORD_COLUMN).isNotNull(), col("_written"))
    return parsed_df.withColumn(RAW_RECORD_COLUMN, corrupt_record).drop("_written")


def _try_cast_lossless(raw_value: Column, data_type: DataType) -> Column:
    """Cast a string column, returning null if a value is ambiguous or would lose precision."""
    if isinstance(data_type, DateType):
        return parse_date(raw_value)
    if isinstance(data_type, DecimalType):
        exceeds_scale = raw_value.rlike(rf"\.[0-9]{{{data_type.scale}}}0*[1-9]")
        return when(~exceeds_scale, raw_value.try_cast(data_type))
    return raw_value.try_cast(data_type)
