"""Fuzz test comparing the table scanner with a full element-tree parser on malformed HTML."""

import random

from pyspark.sql.functions import col

from farmgate.functions.markup import tables_in
from tests import brute_force
from tests.build import frame
from tests.compare import collect_tuples

SNIPPETS = (
    "",
    " Vila  Nova\n",
    "<b>R&#36;</b> 1,5&nbsp;",
    "a<br>b",
    "<SPAN title='<td>'>&ccedil;",
    "<!-- <td>x</td> -->",
    "<script>'</td><tr>'</script>",
    "1 < 2 &amp; 3",
)


def random_table(rng, depth=0):
    def make_element(tag, content):
        cased_tag = rng.choice([tag, tag.upper()])
        return f"<{cased_tag}{rng.choice(['', ' class=x'])}>{content}" + rng.choice(
            ["", f"</{tag}>"]
        )

    def make_cell():
        nested_table = (
            random_table(rng, depth + 1) if depth < 2 and rng.random() < 0.1 else ""
        )
        content = rng.choice(SNIPPETS) + nested_table + rng.choice(SNIPPETS)
        return make_element(rng.choice(["td", "td", "th"]), content)

    def repeat_randomly(factory):
        return "".join(factory() for _ in range(rng.randrange(4)))

    def make_section():
        rows = repeat_randomly(lambda: make_element("tr", repeat_randomly(make_cell)))
        return rng.choice(
            [rows, make_element("tbody", rows), make_element("caption", "Preços")]
        )

    return f"<table>{repeat_randomly(make_section)}</table>"


def describe_table(table):
    rows = table.find("tr")
    first_row_cells = [cell for row in rows[:1] for cell in row.find("td", "th")]
    return {
        "caption": "".join(caption.text for caption in table.find("caption")[:1]),
        "th_texts": [cell.text for cell in table.find("th")],
        "first_row": [{"text": cell.text, "colspan": None} for cell in first_row_cells],
        "rows": [[cell.text for cell in row.find("td")] for row in rows],
    }


def test_table_scanner_matches_element_tree_parser(spark):
    rng = random.Random(5)
    pages_df = frame(
        spark, "html string", [(random_table(rng) * 2,) for _ in range(500)]
    )
    for html, tables in collect_tuples(
        pages_df.withColumn("tables", tables_in(col("html")))
    ):
        assert tables == [
            describe_table(table) for table in brute_force.find_elements(html, "table")
        ], html
