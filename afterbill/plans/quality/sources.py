"""Data quality checks to run on the source tables before an audit."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.sources.schemas import SCHEMAS
from afterbill.sources.tables import Source, Tables, open_tables
from afterbill.storage.scratch import materialize

# (child table, foreign key column, parent table whose id it references)
FOREIGN_KEYS = [
    ("tuition_eligibility_overrides", "academic_partner_id", "partners"),
    ("tuition_eligibility_overrides", "actor_id", "staff_users"),
    ("payor_control_flags", "academic_partner_id", "partners"),
    ("student_term_line_items", "academic_partner_id", "partners"),
    ("student_term_line_items", "current_payment_decision_id", "payment_decisions"),
    ("line_item_states", "student_term_line_item_id", "student_term_line_items"),
    ("payment_decisions", "student_term_line_item_id", "student_term_line_items"),
    ("student_line_items", "academic_partner_id", "partners"),
    ("student_line_items", "invoice_id", "invoices"),
    ("term_line_items", "student_line_item_id", "student_line_items"),
]


def _unpivot_table(tables: Tables, table_name: str, first_place: int) -> DataFrame:
    """Unpivot a table to one row per cell, with strings in ``text`` and all other types in ``number``."""
    struct_exprs = []
    for column_index, (column, dtype) in enumerate(
        SCHEMAS[table_name].items(), first_place
    ):
        number_expr = {"string": "NULL", "timestamp": f"unix_micros({column})"}.get(
            dtype, column
        )
        text_expr = column if dtype == "string" else "string(NULL)"
        struct_exprs.append(
            f"struct({column_index} AS place, {text_expr} AS text, bigint({number_expr}) AS number)"
        )
    return tables[table_name].selectExpr(f"inline(array({', '.join(struct_exprs)}))")


def _profile_columns(tables: Tables) -> DataFrame:
    """Return row, null, distinct, blank and padded counts for each declared column."""
    columns: list[str] = []
    unpivoted_dfs = []
    for table_name, schema in SCHEMAS.items():
        unpivoted_dfs.append(
            _unpivot_table(tables, table_name, first_place=len(columns))
        )
        columns += [f"'{table_name}', '{column}'" for column in schema]
    values_sql = ", ".join(
        f"({column_index}, {names})" for column_index, names in enumerate(columns)
    )
    declared_columns = tables.spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS declared(place, table_name, column_name)"
    )

    value_counts = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("place", "text", "number")
        .agg(*named_exprs(cells="count(1)"))
    )
    count_exprs = {
        "row_count": "sum(cells)",
        "null_count": "sum(cells) FILTER (WHERE text IS NULL AND number IS NULL)",
        "distinct_count": "count(text) + count(number)",
        "blank_count": "sum(cells) FILTER (WHERE trim(text) = '')",
        "padded_count": "sum(cells) FILTER (WHERE trim(text) NOT IN ('', text))",
    }
    profile = value_counts.groupBy("place").agg(*named_exprs(**count_exprs))
    return (
        declared_columns.join(profile, "place", "left")
        .fillna(0, list(count_exprs))
        .drop("place")
    )


def _duplicate_row_count(tables: Tables, profile: DataFrame) -> Column:
    """Build an expression for the number of duplicate rows in each profiled column's table.

    A table with a unique, non-null column cannot have duplicate rows. Only tables without one are
    deduplicated, which avoids a second shuffle of the wide tables.
    """
    keyless_tables = (
        profile.groupBy("table_name")
        .agg(*named_exprs(keyed="any(distinct_count = row_count)"))
        .where("NOT keyed")
    )
    distinct_row_count = F.col("row_count")
    for table_name, _ in keyless_tables.collect():
        count_subquery = tables[table_name].distinct().selectExpr("count(1)").scalar()
        distinct_row_count = F.when(
            F.col("table_name") == table_name, count_subquery
        ).otherwise(distinct_row_count)
    return F.col("row_count") - distinct_row_count


def source_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate all source table schemas and profile nulls, blanks, padding and duplicates.

    Raises ``SchemaError`` listing every missing column and type mismatch. All counts are exact.
    """
    tables = open_tables(spark, source)
    tables.check()
    profile = materialize(_profile_columns(tables))
    return profile.select(
        "table_name",
        "column_name",
        "row_count",
        _duplicate_row_count(tables, profile).alias("repeated_rows"),
        "null_count",
        "distinct_count",
        "blank_count",
        "padded_count",
    )


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """List rows with null ('unset') or unmatched ('dangling') foreign keys; the audit's joins drop most of them."""
    tables = open_tables(spark, source)
    orphan_dfs = []
    for child, column, parent in FOREIGN_KEYS:
        references = tables[child].select(
            *named_exprs(
                table_name=f"'{child}'",
                column_name=f"'{column}'",
                row_id="id",
                missing_id=column,
            )
        )
        # Null foreign keys need no join and would skew it by all landing in one partition.
        parent_ids = tables[parent].selectExpr("id AS missing_id")
        dangling = references.where("missing_id IS NOT NULL").join(
            parent_ids, "missing_id", "left_anti"
        )
        orphan_dfs.append(dangling.unionByName(references.where("missing_id IS NULL")))
    problem_expr = "if(missing_id IS NULL, 'unset', 'dangling') AS problem"
    return (
        reduce(DataFrame.union, orphan_dfs)
        .distinct()
        .selectExpr("table_name", "column_name", "row_id", "missing_id", problem_expr)
    )
