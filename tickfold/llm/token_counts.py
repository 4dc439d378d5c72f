"""Token counts for budgets, length limits and cost estimates."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from tickfold.llm.staging import ship_package
from tickfold.llm.tokenizer import BATCH_BYTES, encoder


def count_tokens(
    docs: DataFrame, tokenizer: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for each full text, without a shuffle.

    ``tokenizer`` is the path to a ``.json`` or ``.model`` file. Counts match the tokenizer library,
    excluding BOS, EOS and padding tokens. An Arrow UDF encodes the texts in batches of about
    ``batch_bytes``, splitting only at token boundaries, and returns just the lengths.

    Each input row produces one output row, including duplicates, so empty input gives an empty
    result. Null and empty texts have 0 bytes and 0 tokens.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(encoder(tokenizer).lengths(texts, batch_bytes))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": token_count("text")})
