"""Listing analyses implemented as Python mappers and reducers, which also serve as examples for custom ones."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tablesieve.operators.cleaning import cast_numeric
from tablesieve.operators.user_code import (
    Group,
    Record,
    Slice,
    map_rows,
    reduce_groups_in_slices,
)


def explode_listing_options(listings: DataFrame) -> DataFrame:
    """Return one row per listing option, with its position in the list."""
    schema = "listing_id string, option_position int, option_name string"
    return map_rows(
        listings.select("listing_id", "major_options"), quoted_options, schema
    )


def summarise_seller_prices(listings: DataFrame) -> DataFrame:
    """Compute each seller's total and priced listing counts, and minimum, median and maximum price."""
    common_fields = "seller_id string, row_count bigint, priced_rows bigint"
    summary_schema = f"{common_fields}, lowest double, lower_middle double, upper_middle double, highest double"
    schema = f"{common_fields}, min_price double, median_price double, max_price double"
    prices = cast_numeric(listings.select("seller_id", "price"), ["price"])
    return reduce_groups_in_slices(
        prices, ["seller_id"], decisive_prices, summary_schema, price_statistics, schema
    )


def quoted_options(listing: Record) -> Iterator[tuple]:
    """Map a listing to one row per single-quoted option, as in ``['Rear Camera', 'Tow Pack']``."""
    tokens = (listing["major_options"] or "").split("'")
    for position, option in enumerate(tokens[1:-1:2], 1):
        yield listing["listing_id"], position, option


def decisive_prices(part: Slice) -> Iterator[tuple]:
    """Stage 1: emit the seller's minimum, two middle and maximum prices, with null for any outside this slice."""
    (priced_count,) = part.filled_counts
    # Null prices sort first, so offset the ranks by the null count.
    ranks = [
        part.row_count - priced_count + rank
        for rank in (0, (priced_count - 1) // 2, priced_count // 2, priced_count - 1)
    ]
    price_by_rank, offset = {}, part.rows_before
    for (price,), count in part.rows:
        price_by_rank |= {
            rank: price for rank in ranks if offset <= rank < offset + count
        }
        offset += count
    yield *part.key, part.row_count, priced_count, *map(price_by_rank.get, ranks)


def price_statistics(seller: Group) -> Iterator[tuple]:
    """Stage 2: merge the seller's slice summaries into the exact minimum, median and maximum price."""
    columns = zip(*(summary for summary, _ in seller.rows), strict=True)
    row_count, priced_count, min_price, median_low, median_high, max_price = (
        next((value for value in values if value is not None), None)
        for values in columns
    )
    yield *seller.key, row_count, priced_count, min_price, (
        median_low / 2 + median_high / 2 if priced_count else None
    ), max_price
