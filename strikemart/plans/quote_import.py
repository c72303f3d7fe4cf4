"""Import quote extracts with schema drift."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from strikemart.operators.conform import conform_to_schema
from strikemart.sources import catalog
from strikemart.sources.tables import Table


def import_quotes(
    extracts: Sequence[DataFrame],
    target: str,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Conform extracts to the raw quote table's schema, append them and return the table.

    `defaults` fills columns missing from an extract. Raw quotes may contain duplicates, so they
    are not deduplicated. A row missing its date, ticker or provider fails the entire import.
    """
    table = Table.open(extracts[0].sparkSession, target, catalog.QUOTES)
    conformed = [
        conform_to_schema(extract, catalog.QUOTES.schema, defaults)
        for extract in extracts
    ]
    table.append(reduce(DataFrame.unionByName, conformed))
    return table.read()
