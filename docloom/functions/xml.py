"""Extract columns from namespaced XML.

Spark's ``xpath`` functions ignore namespaces and fail the job on a malformed document, so each document is parsed
once in Python, in Arrow batches.
"""

from collections.abc import Mapping
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from docloom.functions.literals import sql_name


def extract_xml_fields(
    xml: Column | str,
    root: str,
    paths: Mapping[str, str],
    namespaces: Mapping[str, str],
) -> Column:
    """Return a struct with a ``well_formed`` flag and the text content of the first match of each path under ``root``.

    Prefixes in ``root`` and ``paths`` are resolved through ``namespaces``; documents may use different prefixes.
    """
    full_paths = [f"{root}/{path}" for path in paths.values()]
    field_names = ["well_formed", *paths]
    namespace_map = dict(namespaces)

    def parse_document(document: str | None) -> list:
        wrapper = ElementTree.Element("document")
        try:
            wrapper.append(ElementTree.fromstring(document or ""))
        except ElementTree.ParseError:
            return [None if document is None else False, *(None for _ in full_paths)]
        elements = (wrapper.find(path, namespace_map) for path in full_paths)
        return [
            True,
            *(
                None if element is None else "".join(element.itertext())
                for element in elements
            ),
        ]

    @pandas_udf(
        ", ".join(
            ["well_formed boolean", *(f"{sql_name(name)} string" for name in paths)]
        )
    )
    def extract(documents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [parse_document(document) for document in documents], columns=field_names
        )

    return extract(xml)
