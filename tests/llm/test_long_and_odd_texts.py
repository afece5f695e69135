"""Names in known contexts, scores whatever the partitions, parts of pages told by their names, and long inputs that once took quadratic time."""

import random

import numpy as np
import pytest
from threatloom.llm import html_text, private_data


def test_names_and_grouped_numbers_are_found_where_numbers_are_known_to_stand(spark):
    # numbers and names made up for the test
    texts = {i: f"please call +49 171 55{i:02d}{i * 7 % 90 + 10} today or later" for i in range(30)}
    texts |= {100: "please call 01712345678 today or", 101: "please call 0171 234 5678 today or",
              102: "please call Anna Maria Schmidt today or", 103: "we saw Anna Maria Schmidt there", 104: "order 01712345678 was"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["_added"] for r in private_data.find_private(docs).collect()}
    assert [texts[i][m["start"]:m["end"]] for i in (100, 101, 102) for m in found[i]] == [
        "01712345678", "0171 234 5678", "Anna Maria Schmidt"]
    assert not any(found[i] for i in texts if i not in (100, 101, 102))


def test_places_in_a_long_text_of_numbers(spark):
    text = " ".join(f"a{i}@b.example +1{10**8 + i}," for i in range(20_000))
    row = private_data.find_private(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row["_email"]) == len(row["_phone"]) == 20_000
    assert all(text[m["start"]:m["end"]] == m["value"] for m in row["_email"] + row["_phone"])


def test_long_lists_without_end_tags():
    items, _ = html_text.page_blocks("<div><article><ul>" + "<li>item</b></div>" * 60_000 + "</article><p>after")
    assert len(items) == 60_000


def test_parts_of_a_page_are_told_by_their_names():
    page = ('<body class="no-sidebar"><div class="advert-box">buy</div><div id="reader_comments">nice</div>'
            '<div class="right-sidebar">the text</div><p class="share-price">rises</p><ul class="main-menu"><li>home</ul></body>')
    assert html_text.page_blocks(page) == (["the text", "rises"], False)
