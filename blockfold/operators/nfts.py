"""Ownership history of non-fungible tokens, read from their transfer events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockfold.functions.chain import is_transfer_topics, topic_address, topics_array
from blockfold.functions.numbers import hex_digits_to_text

TOKEN_ID = r"^0x[0-9a-fA-F]{1,64}\z"
# One token's transfers are put in order within stretches of so many blocks.
STRETCH = 100_000


def nft_ownership(landing_logs: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Who held each token id from which block to which; ``released_block`` is NULL for the present owner.

    Takes transfer events with exactly four topics, the last of which is the token id. Transfers follow each other
    within a stretch of blocks, and a stretch's last one is followed by the token's next stretch. So a token
    that moves all the time is spread over tasks. ``landing_logs`` is read twice and should be a stored table.
    """
    topics = F.col("parts")
    events = landing_logs.withColumn("parts", topics_array("topics")).filter(is_transfer_topics(topics) & (F.size(topics) == 4))
    events = events.filter(F.forall(topics, lambda t: t.isNotNull()) & topics[3].rlike(TOKEN_ID))
    moves = events.select(
        "log_id",
        F.lower("contract_address").alias("token_address"),
        hex_digits_to_text(F.substring(topics[3], 3, 64)).alias("token_id"),
        topic_address(topics[1]).alias("previous_owner"),
        topic_address(topics[2]).alias("owner"),
        F.col("block_number").alias("acquired_block"),
        "log_index",
        F.floor(F.col("block_number") / stretch).alias("stretch"),
    )
    token = ["token_address", "token_id"]
    stretches = moves.groupBy(*token, "stretch").agg(F.min("acquired_block").alias("first"))
    following = stretches.select(*token, "stretch", F.lead("first").over(Window.partitionBy(*token).orderBy("stretch")).alias("following"))
    in_order = Window.partitionBy(*token, "stretch").orderBy("acquired_block", "log_index", "log_id")
    released = moves.withColumn("next", F.lead("acquired_block").over(in_order)).join(following, [*token, "stretch"])
    return released.select("log_id", *token, "previous_owner", "owner", "acquired_block", F.coalesce("next", "following").alias("released_block"))
