"""Convert conversations into training examples, one per reply.

A turn is formatted as ``<turn><role>user</role>Hello</turn>`` followed by a newline. If a role or
text contains one of these four markers, a backslash is inserted after its ``<``, so content cannot
inject or close a turn and always round-trips exactly. Uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.words import or_empty

TURN_START = "<turn><role>"
ROLE_END = "</role>"
TURN_END = "</turn>\n"
BYTES_PER_SALT = 64 << 20

_MARKER_CHARS = len(TURN_START + ROLE_END + TURN_END)

# Matches what follows a marker's "<", at any level of escaping.
_MARKER_LOOKAHEAD = r"(?=\\*+/?(?:turn|role)>)"


def escape(text: Column) -> Column:
    """Escape each marker by adding a backslash after its ``<``."""
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def _salt_conversations(conversations: DataFrame, bytes_per_salt: int) -> DataFrame:
    """Replicate each conversation once per salt (``lane``), shuffling only those with several salts.

    If every other turn is a reply, a conversation's examples total about ``turns * bytes / 4``.
    Each salt produces about ``bytes_per_salt`` of that, with at most one salt per shuffle partition.
    """
    num_partitions = int(
        conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    required_salts = F.ceil(F.col("bytes") / (4 * bytes_per_salt) * F.size("turns"))
    with_salt_count = conversations.withColumn(
        "lanes", F.least(required_salts, F.size("turns"), F.lit(num_partitions))
    )
    num_salts = F.col("lanes")
    salted = with_salt_count.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    partition_id = F.pmod(
        F.hash("conv_id") + F.col("lane"), F.lit(num_partitions)
    ).cast("int")
    return salted.filter(num_salts == 1).union(
        salted.filter(num_salts > 1).repartitionById(num_partitions, partition_id)
    )


def build_prefix_examples(
    turns: DataFrame,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    bytes_per_salt: int = BYTES_PER_SALT,
) -> DataFrame:
    """Build one example per reply, with all earlier turns as context and loss on that reply only.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each example has ``conv_id``,
    ``n_turns``, the formatted ``text``, the loss mask ``[loss_start, loss_end)`` in zero-based code
    points, and ``is_last``, which flags the example covering the whole conversation. With
    ``keep_unanswered``, a conversation that does not end in a reply gets an extra example with
    all its turns and an empty mask, so that no turn is lost.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then by
    role and text; duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces no examples.

    The last example stores a whole conversation in one value, so task memory stays within a few
    times the largest output row. Output grows quadratically with conversation length, so long ones
    are salted across tasks that each produce about ``bytes_per_salt``. Results are unaffected.
    """
    role = or_empty("role").alias("role")
    text = or_empty("text").alias("text")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )

    def format_turn(turn: Column) -> Column:
        role = escape(turn["role"])
        text = escape(turn["text"])
        return F.concat(F.lit(TURN_START), role, F.lit(ROLE_END), text, F.lit(TURN_END))

    total_bytes = F.sum(F.octet_length(role) + F.octet_length(text) + _MARKER_CHARS)
    conversations = turns.groupBy("conv_id").agg(
        sorted_turns.alias("turns"), total_bytes.alias("bytes")
    )
    salt_columns = ["conv_id", "lane", "lanes"]
    prefix_ends = (
        _salt_conversations(conversations, bytes_per_salt)
        .select(
            *salt_columns,
            F.transform("turns", format_turn).alias("written"),
            "turns.role",
        )
        .select(*salt_columns, "written", F.posexplode("role").alias("place", "role"))
        .filter(F.pmod(F.xxhash64("place"), "lanes") == F.col("lane"))
    )
    n_turns = F.col("place") + 1
    is_reply = F.col("role") == reply_role
    is_last = n_turns == F.size("written")
    overhead_chars = F.length(escape(F.col("role"))) + _MARKER_CHARS
    reply_chars = F.length(F.element_at("written", n_turns)) - overhead_chars
    examples = prefix_ends.filter(is_reply | (is_last & F.lit(keep_unanswered))).select(
        "conv_id",
        n_turns.alias("n_turns"),
        F.concat_ws("", F.slice("written", 1, n_turns)).alias("text"),
        F.when(is_reply, reply_chars).otherwise(0).alias("loss_chars"),
        is_last.alias("is_last"),
    )
    loss_end = F.length("text") - len(TURN_END)
    mask_columns = {"loss_start": loss_end - F.col("loss_chars"), "loss_end": loss_end}
    return examples.withColumns(mask_columns).drop("loss_chars")


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, ROLE_END, 1), F.lit(len(TURN_START) + 1)
        )
        content = F.substring_index(turn, ROLE_END, -1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(
        F.filter(F.split(text, TURN_END), lambda turn: turn != ""), parse_turn
    )


def masked_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """Extract and unescape the reply covered by an example's loss mask."""
    return unescape(F.substr(text, loss_start + 1, loss_end - loss_start))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums of the examples' turns and trainable text.

    Everything is parsed from the formatted text and masks, so reconciling the result with the
    source verifies that formatting is lossless and each reply is trained on exactly once.
    """
    text = F.col("text")
    reply = masked_text(text, F.col("loss_start"), F.col("loss_end"))
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    parsed_examples = examples.select(
        "conv_id",
        F.when(F.col("is_last"), parse_turns(text)).alias("turns"),
        F.struct("n_turns", reply.alias("text")).alias("reply"),
        F.length(text).alias("chars"),
    ).select(
        "conv_id",
        F.array_size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        "reply",
        "chars",
    )
    return (
        parsed_examples.groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.concat_ws("", F.sort_array(F.collect_list("reply"))["text"]).alias(
                "loss"
            ),
            F.sum("chars").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .select(
            *("conv_id", "n_turns", "turns_sha256"),
            F.length("loss").cast("bigint").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            *("formatted_chars", "n_examples"),
        )
    )
