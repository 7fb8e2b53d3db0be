"""Out-links grouped into blocks for iterative message passing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    try_divide,
    xxhash64,
)

from linkloom.operators.placement import JoinStrategy, repartition_for_fanout
from linkloom.sources.scratch import materialize, materialize_with_metrics

BLOCK_SIZE = 20_000


@dataclass(frozen=True)
class LinkBlocks:
    """A graph's links, materialized once as arrays of bounded length.

    Each iteration joins one row per page rather than one per link, and explodes the links just before
    the partial aggregation. To handle skew, a page whose links exceed one block is salted. The salt
    (``lane``) is part of the join key, so even a page with a third of all links is distributed across
    many tasks.

    Attributes:
        rows: ``(id, lane, share, targets)``; each target receives the fraction ``share`` of page ``id``'s value.
        wide_pages: ``(id, lanes)`` for the pages with more than one lane; None if there are none.
    """

    rows: DataFrame
    wide_pages: DataFrame | None

    @classmethod
    def from_links(
        cls,
        links: DataFrame,
        weight: str | None = None,
        longest: int | None = None,
        block_size: int = BLOCK_SIZE,
    ) -> "LinkBlocks":
        """Build blocks from distinct ``(src, dst)`` rows. Shares are uniform, or proportional to column ``weight``.

        ``longest`` is an optional upper bound on out-degree, which can avoid counting the links per page.
        """
        links = links.select(
            col("src").alias("id"),
            "dst",
            (col(weight) if weight else lit(1)).alias("weight"),
        )
        if not weight and longest is not None and longest <= block_size:
            return cls(_build_unsplit_blocks(links), None)
        is_wide = col("lanes") > 1
        totals = links.groupBy("id").agg(
            F.sum("weight").alias("total"),
            ceil(count("*") / block_size).cast("int").alias("lanes"),
        )
        # With uniform shares, only pages that span several blocks need their total joined in.
        totals, metrics = materialize_with_metrics(
            totals if weight else totals.where(is_wide), wide=count_if(is_wide)
        )
        if not weight and not metrics["wide"]:
            return cls(_build_unsplit_blocks(links), None)
        salted = links.join(totals, "id", "left").withColumn(
            "lane", _salt_key(xxhash64("dst"))
        )
        blocks = (
            repartition_for_fanout(salted, "id", "lane")
            .groupBy("id", "lane", "weight", "total")
            .agg(_collect_sorted_targets())
        )
        share = col("weight") / coalesce("total", size("targets"))
        rows = materialize(blocks.select("id", "lane", share.alias("share"), "targets"))
        return cls(
            rows,
            totals.where(is_wide).select("id", "lanes") if metrics["wide"] else None,
        )

    @classmethod
    def from_lists(
        cls, adjacency: DataFrame, block_size: int = BLOCK_SIZE
    ) -> "LinkBlocks":
        """Split ``(title, links)`` rows into blocks. Titles are used as ids, and every title has a lane 0."""
        out_degree = size("links")
        lanes = sequence(
            lit(0), greatest(ceil(out_degree / block_size) - 1, lit(0)).cast("int")
        )
        rows, metrics = materialize_with_metrics(
            adjacency.withColumn("lane", explode(lanes)).select(
                col("title").alias("id"),
                "lane",
                try_divide(lit(1.0), out_degree).alias("share"),
                F.slice("links", col("lane") * block_size + 1, block_size).alias(
                    "targets"
                ),
            ),
            last_lane=F.max("lane"),
        )
        wide_pages = (
            rows.where(col("lane") > 0)
            .groupBy("id")
            .agg((F.max("lane") + 1).alias("lanes"))
        )
        return cls(rows, materialize(wide_pages) if metrics["last_lane"] else None)

    def attach(
        self, values: DataFrame, how: str = "inner", placed: JoinStrategy | None = None
    ) -> DataFrame:
        """Join rows keyed by page ``id`` to each block of their page. ``placed`` applies an optional join hint."""
        join_keys = ["id"]
        if self.wide_pages is not None:
            lanes = sequence(lit(0), coalesce("lanes", lit(1)) - 1)
            values = values.join(self.wide_pages, "id", "left").withColumn(
                "lane", explode(lanes)
            )
            values = values.drop("lanes")
            join_keys = ["id", "lane"]
        return self.rows.join(placed(values) if placed else values, join_keys, how)

    def attach_to_one(
        self, values: DataFrame, salt: Column, placed: JoinStrategy | None = None
    ) -> DataFrame:
        """Join each row to a single lane of its page, selected by the integer ``salt`` modulo ``lanes``."""
        if self.wide_pages is None:
            return self.rows.join(
                placed(values) if placed else values, "id"
            ).withColumn("lanes", lit(1))
        salted = values.join(self.wide_pages, "id", "left").withColumn(
            "lane", _salt_key(salt)
        )
        return self.rows.join(
            placed(salted) if placed else salted, ["id", "lane"]
        ).fillna({"lanes": 1})

    def send(self, values: DataFrame, placed: JoinStrategy | None = None) -> DataFrame:
        """Propagate each row of ``values`` along every out-link of its page.

        In the result, ``id`` is the destination page, ``src`` the source page and ``share`` the normalized link weight.
        """
        value_columns = [name for name in values.columns if name != "id"]
        return self.attach(values, placed=placed).selectExpr(
            "explode(targets) AS id", "id AS src", "share", *value_columns
        )

    def with_page_columns(self, pages: DataFrame) -> "LinkBlocks":
        """Denormalize the columns of ``pages`` onto the blocks to avoid joining them in every iteration."""
        return LinkBlocks(materialize(self.attach(pages)), self.wide_pages)

    def split_by(self, group: Column) -> "LinkBlocks":
        """Split each block by the ``group`` of its targets, a numeric expression over ``dst``.

        This allows a large value to be sent once per group rather than once per link.
        """
        links = repartition_for_fanout(self.rows, "id", "lane").withColumn(
            "dst", explode("targets")
        )
        split_blocks = links.groupBy(
            "id", "lane", "share", group.cast("int").alias("group")
        ).agg(_collect_sorted_targets())
        return LinkBlocks(materialize(split_blocks), self.wide_pages)


def _build_unsplit_blocks(links: DataFrame) -> DataFrame:
    blocks = (
        repartition_for_fanout(links, "id").groupBy("id").agg(_collect_sorted_targets())
    )
    return materialize(
        blocks.select(
            "id", lit(0).alias("lane"), (1 / size("targets")).alias("share"), "targets"
        )
    )


def _collect_sorted_targets() -> Column:
    return sort_array(collect_list("dst")).alias("targets")


def _salt_key(salt: Column) -> Column:
    return pmod(salt, coalesce("lanes", lit(1))).cast("int")
