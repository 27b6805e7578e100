"""Read and parse the marketplace's JSON feed.

A feed is a DataFrame of ``(doc_path, body)``, read either from a directory tree (see
:class:`FeedTree`) or from a Parquet copy of one. The path identifies a document's contents::

    live/CATEGORY/groups/PAGE.json                    the sets, which the feed calls groups
    live/CATEGORY/SET/products/PAGE.json              today's products for a set
    live/CATEGORY/SET/prices/PAGE.json                today's prices for a set
    archive/YYYY-MM-DD/CATEGORY/SET/prices/PAGE.json  historical prices for a set

Every body is a response envelope, ``{"success": true, "results": [items]}``. Price items include
neither their set nor their date; both are parsed from the path.
"""

import secrets
from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintcurve.functions.dates import is_in_dates
from mintcurve.operators.reshape import flatten_attributes
from mintcurve.runtime import checkpointed
from mintcurve.sources.files import read_text_files

CARD_CATEGORY = 3

# Maps each landing column to the name and type of its source JSON field.
FieldMapping = Mapping[str, tuple[str, str]]

SET_FIELDS = {
    "group_id": ("groupId", "bigint"),
    "group_name": ("name", "string"),
    "abbreviation": ("abbreviation", "string"),
    "is_supplemental": ("isSupplemental", "boolean"),
    "published_on": ("publishedOn", "string"),
    "modified_on": ("modifiedOn", "string"),
}
PRODUCT_FIELDS = {
    "product_id": ("productId", "bigint"),
    "group_id": ("groupId", "bigint"),
    "product_name": ("name", "string"),
    "clean_name": ("cleanName", "string"),
    "product_url": ("url", "string"),
    "image_url": ("imageUrl", "string"),
    "modified_on": ("modifiedOn", "string"),
}
ATTRIBUTE_FIELDS = {
    "product_id": ("productId", "bigint"),
    "attributes": (
        "extendedData",
        "array<struct<name:string, displayName:string, value:string>>",
    ),
}
PRICE_FIELDS = {
    "product_id": ("productId", "bigint"),
    "sub_type_name": ("subTypeName", "string"),
    "low_price": ("lowPrice", "double"),
    "mid_price": ("midPrice", "double"),
    "high_price": ("highPrice", "double"),
    "market_price": ("marketPrice", "double"),
    "direct_low_price": ("directLowPrice", "double"),
}

_NUMBER_PATTERN = "[0-9]{1,18}"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_VALID_PATH_PATTERN = (
    rf"\A(live/{_NUMBER_PATTERN}/(groups|{_NUMBER_PATTERN}/(products|prices))"
    rf"|archive/{_DATE_PATTERN}/{_NUMBER_PATTERN}/{_NUMBER_PATTERN}/prices)/{_NUMBER_PATTERN}\.json\z"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Randomized so that no document can contain or spoof this field name.
_WRAPPER_KEY = f"wrapper_{secrets.token_hex(16)}"


class FeedError(RuntimeError):
    """Raised when a required document is unreadable or reports a failure."""


def read_documents(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """Read documents from ``folders`` under ``root``. Unpaginated endpoint files become page 0."""
    files = read_text_files(spark, root, "{*.json,groups,products,prices}", folders)
    return files.selectExpr(
        "if(path LIKE '%.json', path, path || '/0.json') AS doc_path", "body"
    )


def parse_document_paths(documents: DataFrame) -> DataFrame:
    """Parse ``endpoint``, ``archive_date``, ``category_id`` and ``group_id`` from each path.

    All four added columns are null if the path does not match the feed layout.
    """
    date_expr = "if(startswith(doc_path, 'archive/'), try_cast(substr(doc_path, 9, 10) AS date), NULL)"
    is_valid = f"doc_path RLIKE r'{_VALID_PATH_PATTERN}' AND (doc_path LIKE 'live/%' OR {date_expr} IS NOT NULL)"
    with_parts = documents.selectExpr(
        "*", f"if({is_valid}, split(doc_path, '/'), NULL) AS parts"
    )
    return with_parts.selectExpr(
        "* EXCEPT (parts)",
        "element_at(parts, -2) AS endpoint",
        "if(parts[0] = 'archive', date(parts[1]), NULL) AS archive_date",
        "bigint(if(parts[0] = 'archive', parts[2], parts[1])) AS category_id",
        "if(element_at(parts, -2) = 'groups', NULL, bigint(element_at(parts, -3))) AS group_id",
    )


def parse_envelopes(documents: DataFrame) -> DataFrame:
    """Add ``status`` (unreadable, failed, empty or ok) and ``results``, the items as JSON strings.

    ``results`` is undefined for an unreadable document. Items are parsed individually later, so a
    malformed item cannot affect the others.
    """
    # Spark's JSON parser stops after the first value and skips over errors inside typed fields, so
    # wrap the body in an array and accept it only if a sentinel element follows. A reported error
    # may be just a type mismatch, so fall back to an untyped parse to check the syntax.
    prefix = f'{{"{_WRAPPER_KEY}":['
    suffix = f',{{"{_WRAPPER_KEY}":true}}],"closed":true}}'
    wrapped = F.concat(F.lit(prefix), "body", F.lit(suffix))
    element_type = (
        f"struct<success: boolean, results: array<string>, {_WRAPPER_KEY}: boolean>"
    )
    typed_json = F.from_json(
        "_wrapped",
        f"{_WRAPPER_KEY} array<{element_type}>, fault string",
        _STRICT_JSON_OPTIONS,
    )
    untyped_json = F.from_json("_wrapped", "closed boolean", _STRICT_JSON_OPTIONS)
    parsed = (
        documents.withColumn("_wrapped", wrapped)
        .withColumn("_body", typed_json)
        .withColumn("_is_json", F.col("_body.fault").isNull() | untyped_json["closed"])
    )
    envelope, sentinel = (f"get(_body.{_WRAPPER_KEY}, {index})" for index in (0, 1))
    return parsed.selectExpr(
        "* EXCEPT (_wrapped, _body, _is_json)",
        f"""CASE WHEN (_is_json AND {sentinel}.{_WRAPPER_KEY}) IS NOT TRUE
                      OR {envelope} IS NULL THEN 'unreadable'
                 WHEN NOT {envelope}.success THEN 'failed'
                 WHEN array_size({envelope}.results) > 0 THEN 'ok'
                 ELSE 'empty' END AS status""",
        f"{envelope}.results AS results",
    )


def read_items(
    envelopes: DataFrame, fields: FieldMapping, *passthrough_columns: str
) -> DataFrame:
    """Explode envelopes into one row per item, or a single error row if ``problem`` is set.

    This returns both items and errors in a single pass. Missing fields are null, and unknown
    fields are ignored.
    """
    schema = ", ".join(f"{field} {data_type}" for field, data_type in fields.values())
    passthrough_columns = (*passthrough_columns, "problem")
    items_expr = "if(problem IS NULL, results, array(NULL))"
    # Use an outer explode: Spark pushes a filter below a plain explode, which re-parses the JSON.
    return (
        envelopes.selectExpr(
            *passthrough_columns, f"posexplode_outer({items_expr}) AS (position, item)"
        )
        .filter("position >= 0")
        .selectExpr(*passthrough_columns, f"from_json(item, '{schema}') AS item")
        .selectExpr(
            *passthrough_columns,
            *[f"item.{field} AS {name}" for name, (field, _) in fields.items()],
        )
    )


def read_prices(envelopes: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Apply :func:`read_items` to price envelopes with a ``price_date``, and add ``landed_at``."""
    return read_items(
        envelopes, PRICE_FIELDS, "price_date", "group_id", *passthrough_columns
    ).withColumn("landed_at", F.expr("convert_timezone('UTC', localtimestamp())"))


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return the path metadata, validation status and item count of each document."""
    return parse_envelopes(parse_document_paths(documents)).selectExpr(
        "doc_path",
        "endpoint",
        "archive_date",
        "category_id",
        "group_id",
        "if(endpoint IS NULL, 'bad_path', status) AS status",
        """if(endpoint IS NULL OR status = 'unreadable', NULL,
              bigint(coalesce(array_size(results), 0))) AS item_count""",
    )


class Feed:
    """Feed reader for one category. Documents are filtered by path before any body is parsed."""

    def __init__(self, documents: DataFrame, category: int = CARD_CATEGORY):
        self.documents = documents
        self.category = category

    def catalog(self) -> dict[str, DataFrame]:
        """Return today's ``card_sets`` with their ``card_products`` and ``product_attributes``.

        Raises :class:`FeedError` if any page is unusable, rather than return a partial catalog.
        """
        pages = self._pages_of_listed_sets("products")
        products = checkpointed(read_items(pages, PRODUCT_FIELDS | ATTRIBUTE_FIELDS))
        problems = self._sets.select("problem").union(products.select("problem"))
        problem_count, example = problems.selectExpr(
            "count(problem)", "min(problem)"
        ).first()
        if problem_count:
            raise FeedError(
                f"{problem_count} catalog documents are unusable, such as {example}"
            )
        return {
            "card_sets": self._sets.select(*SET_FIELDS),
            "card_products": products.select(*PRODUCT_FIELDS),
            "product_attributes": flatten_attributes(
                products, "product_id", "attributes"
            ).toDF(
                "product_id",
                "attribute_name",
                "attribute_display_name",
                "attribute_value",
            ),
        }

    def live_price_pages(self, today: date) -> DataFrame:
        """Return the envelopes needed for today's prices, with ``problem`` set on unusable ones."""
        # Set listing pages hold no prices, but an unusable one would leave the day incomplete.
        listing_problems = self._sets.filter("problem IS NOT NULL").select("problem")
        pages = self._pages_of_listed_sets("prices").unionByName(
            listing_problems, allowMissingColumns=True
        )
        return pages.withColumn("price_date", F.lit(today))

    def archive_price_pages(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Return the archived price envelopes for ``dates``, or for all dates by default.

        ``problem`` is set on unreadable ones. Archives are final, so ``success`` flags are ignored.
        """
        folders = (
            ("",) if dates is None else [f"{day}/{self.category}" for day in dates]
        )
        category_filter = f"substr(doc_path, 20) LIKE '{self.category}/%'"
        pages = self._located("archive/", folders).filter(category_filter)
        if dates is not None:
            pages = pages.filter(is_in_dates("archive_date", dates))
            if dates:
                # A range filter on the path enables data skipping with Parquet statistics.
                min_path = f"archive/{min(dates)}/"
                max_path = f"archive/{max(dates)}/~"
                pages = pages.filter(F.col("doc_path").between(min_path, max_path))
        return _with_problem_column(parse_envelopes(pages), "unreadable").withColumn(
            "price_date", F.col("archive_date")
        )

    def _documents_in(self, folders: Sequence[str]) -> DataFrame:
        """Return the documents in ``folders``. The result may include other documents too."""
        return self.documents

    def _located(self, prefix: str, folders: Sequence[str] = ("",)) -> DataFrame:
        documents = self._documents_in([prefix + folder for folder in folders])
        matching = documents.filter(F.col("doc_path").startswith(prefix))
        return parse_document_paths(matching).filter("endpoint IS NOT NULL")

    @cached_property
    def _sets(self) -> DataFrame:
        """The sets, checkpointed so Spark sees they are small and joins without shuffling bodies."""
        pages = parse_envelopes(self._located(f"live/{self.category}/groups"))
        return checkpointed(
            read_items(_with_problem_column(pages, "unreadable", "failed"), SET_FIELDS)
        )

    def _pages_of_listed_sets(self, endpoint: str) -> DataFrame:
        pages = self._located(f"live/{self.category}/").filter(
            f"endpoint = '{endpoint}'"
        )
        required_pages = pages.join(self._sets, "group_id", "left_semi")
        return _with_problem_column(
            parse_envelopes(required_pages), "unreadable", "failed"
        )


class FeedTree(Feed):
    """A feed backed by a directory tree. Only directories for the requested dates are listed."""

    def __init__(self, spark: SparkSession, root: str, category: int = CARD_CATEGORY):
        super().__init__(read_documents(spark, root, folders=()), category)
        self.root = root

    def _documents_in(self, folders: Sequence[str]) -> DataFrame:
        return read_documents(self.documents.sparkSession, self.root, folders)


def _with_problem_column(envelopes: DataFrame, *error_statuses: str) -> DataFrame:
    description = F.expr("doc_path || ' (' || status || ')'")
    return envelopes.withColumn(
        "problem", F.when(F.col("status").isin(*error_statuses), description)
    )
