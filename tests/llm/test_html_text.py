from __future__ import annotations

from estrella.llm.html_text import FEATURES, extract_text, main_text, trained_tree

# A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site work better for you.</div>
<!-- <p>not shown</p> --><article><h1>A  title &amp; more</h1><p>One&nbsp;two<br>three <b>bo</b>ld.
<p>Read <a href="x">this</a>.</p><script>var t = "</p><p>no";</script><p>Ok.</p><div class="ad">Buy now</div>
<form>Your name <input name=n></form></article><section id="comments"><article class="comment">I liked this text a lot, thank you</article>
</section><aside>Related <a href="y">story</a></aside><footer>&copy; Site</footer>"""


def test_only_the_article_is_left():
    assert main_text(PAGE) == "A title & more\n\nOne two three bold.\n\nRead this.\n\nOk."


def test_pages_without_an_article_are_told_by_their_blocks():
    text = "plain words of a longer text " * 8
    page = f"<ul><li><a href=a>One</a><li><a href=b>Two</a></ul><h2>A short title for it</h2><p>{text}</p><p>{text}</p><ul><li><a>x</a><li><a>y</a></ul>"
    assert main_text(page) == "\n\n".join(["A short title for it", text.strip(), text.strip()])


def test_names_and_forms_do_not_hide_whole_texts():
    text = ("plain words of a longer text " * 8).strip()
    links = "<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>"
    for name in ("social-science-article", "ad-hoc-report", "has-sidebar", "no-comments", "form-follows-function"):
        assert main_text(f"{links}<div class='{name}'><p>{text}</p></div>{links}") == text, name
    for name in ("ad", "comment-list", "cookieNotice", "x related-posts sidebar"):
        assert main_text(f"<p>{text}</p><div class='{name}'><p>{text}</p></div>") == text, name
    page = f"<body><form action=x><nav>{links}</nav><h2>A title</h2><p>{text}</p><p>{text}</p><div id=footer>Imprint and contact</div></form>"
    assert main_text(page) == "\n\n".join(["A title", text, text])
    assert main_text(f"<p>{text}</p><form><p>Your name and address, please</p></form>") == text


def test_neighbours_tell_short_blocks():
    text = ("plain words of a longer text " * 8).strip()
    assert main_text(f"<p>{text}</p><p>So be it</p><p>{text}</p>") == f"{text}\n\nSo be it\n\n{text}"
    assert main_text(f"<ul><li><a>One</a></ul><p>So be it</p><ul><li><a>Two</a></ul><p>{text}</p>") == text

    assert main_text(f"<article><p><a href=x>Read on</a></p><p>{text} {text}</p></article>") == f"Read on\n\n{text} {text}"

    def features(node):
        return {FEATURES[node[0]]} | features(node[2]) | features(node[3]) if isinstance(node, tuple) else set()

    assert {f for f in features(trained_tree()) if f.endswith(("before", "after"))}


def test_elements_named_like_unshown_ones_are_shown():
    for tag in ("svg-icon", "button-group", "select-menu", "template-part", "title-bar", "script-note"):
        assert main_text(f"<article><p>One <{tag}>two</{tag}> three.</p><p>Four.</p></article>") == "One two three.\n\nFour."
        assert main_text(f"<article><p>One.</p><{tag}><p>Two.</p></article>") == "One.\n\nTwo."


def test_unshown_elements_hide_only_what_they_enclose():
    for tag in ("button", "select", "svg", "template"):
        for inside in ("x", "<div>x</div>", "<p>x<p>y", "<a>x", "<b>x", "<style>x</style>", f"<{tag}-x>y</{tag}-x>"):
            page = f"<article><p>One <{tag} class=share>{inside}</{tag}> two.<p>Three.</article>"
            assert main_text(page) == "One two.\n\nThree.", page
        for page in (f"<article><p>One.</p><{tag} class=share><p>Two.</p><p>Three.</p></article>",
                     f"<article><p>One.<{tag}></p><p>Two.</p><p>Three. <{tag}>x</{tag}></p></article>"):
            assert main_text(page) == "One.\n\nTwo.\n\nThree.", page
    assert main_text("<article><p>One <svg><title>x</svg> two.</p><svg><svg>x</svg>y</svg><p>Three.</article>") == "One two.\n\nThree."


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "<!-- open", "<script>open", "<article><p>" + "long " * 50_000, '<a "' * 3000, "<b>" * 20_000 + "</p>" * 20_000]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in pages], "html string").select(extract_text("html")).collect()]
    assert got[:2] == ["", ""] and got[4:6] == ["", ""] and len(got[6]) == 249_999
