"""Pages with broken markup, deep nesting and builder-made boxes.  All pages are made up."""

import random
import time

from blotter.llm.html_text import extract_text, main_text

PARTS = ["<div>", "</div>", "<p>", "</p>", "<![", "<![if x]>", "<!--", "-->", "]]>", "<!", "&#", "&amp;", "<table>", "<td>", "<li", "='",
         '"', ">", "text, a", "<article>", "</article>", "<script>", "</script>", "<?", "<!DOCTYPE", "[", "<form>", "<div class=widget>"]


def test_unknown_marked_sections_do_not_stop_a_page():
    assert main_text("<article><p>Before, this.<![foo[ x ]]><p>After, that.<![endif]--><p>End</article><![") == "Before, this. After, that. End"


def test_no_broken_page_stops_the_job(spark):
    draw = random.Random(9)
    pages = [None, "", *("".join(draw.choices(PARTS, k=12)) for _ in range(3000))]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    assert extract_text(df).where("text is not null").count() == len(pages)
    assert extract_text(df.limit(0)).count() == 0


def test_articles_built_of_boxes():
    boxes = "".join(f"<div class='elementor-widget elementor-widget-text'><p>Part {i}, long and good.</p></div>" for i in range(5))
    expected = " ".join(f"Part {i}, long and good." for i in range(5))
    for tag in ("article", "div"):
        assert main_text(f"<{tag}>{boxes}</{tag}><div class='widget nav-menu'><p>Side, side</p></div>") == expected
    assert main_text(f"<div><p>Main text, long enough.</p><p>{'More, ' * 9}</p></div><div class=widget><p>About, me</p></div>").endswith("More,")


def test_time_grows_with_the_length_of_a_page():
    for part in ("<div>", "<p><table><tr><td>", "<li><div>", "<div></q></table>", "<div class=widget>"):
        times = []
        for n in (4_000, 32_000):
            began = time.process_time()
            assert main_text(part * n + "<p>text, here").endswith("text, here") or "widget" in part
            times.append(time.process_time() - began)
        assert times[1] < 30 * times[0] + 0.5
