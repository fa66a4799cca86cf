"""Synthetic websites with known article text, in layouts from semantic HTML to plain divs."""

import random
from html import escape

from tests.llm.corpora import generate_text

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header>{notice}<main><article><header>
        <h1>{title}</h1></header>{body}<footer>{small}</footer></article><section id=comments>
        {comments}</section></main><aside>{teaser}</aside><footer>{small}</footer>""",
    "named": """<div id="masthead">{menu}</div>{notice}<div class="page has-sidebar"><div
        class="post-{n}"><h1>{title}</h1><div class="entryContent">{body}<div class="ad-slot">
        {small}</div></div></div><div class="commentList">{comments}</div><div class="sidebar">
        {teaser}</div></div><form><p>Sign up for the newsletter<input></form>""",
    "opaque": """<div class="kq">{menu}</div><div class="zt"><p>{fixed}</p></div><div class="wv">
        <div class="px"><h1>{title}</h1>{body}<div class="sh">Share this story</div></div>
        <div class="rm">{comments}</div><div class="lb">{teaser}</div></div>
        <div class="ff">{small}</div>""",
    "nested": """<div class="kq">{menu}</div><div class="px"><h1>{title}</h1>{body}
        <div class="rl">{menu}</div><div class="rm">{comments}</div></div><div>{fixed}</div>""",
    "boxed": """<div class="kq">{menu}</div><div class="px"><h2>{title}</h2><div class="bd">{body}
        <div class="zq">{small}</div><div class="rm"><h3>Leserbriefe</h3><p>{small}</p></div></div>
        </div><div>{fixed}</div>""",
    "bare": """<div>{menu}</div><div><p>{fixed}</p></div><div><div><h1>{title}</h1>{body}</div>
        <div>{comments}</div></div><div>{teaser}</div><div><p>{small}</p></div>""",
    "table": """<table><tr><td colspan=3>{fixed}<tr><td>{menu}<td><h1>{title}</h1>{body}
        <td>{teaser}<tr><td colspan=3>{small}</table>""",
    "headless": """<div class="kq">{menu}</div><div class="zt"><p>{fixed}</p></div><div class="px">
        {body}</div><div class="rm">{comments}</div><div class="ff">{small}</div>""",
    "traits": """<nav>{menu}</nav><div><article class="post has-comments category-social">
        <h1>{title}</h1>{body}</article><div id=comments>{comments}{comments}{comments}{comments}
        </div></div><footer>{small}</footer>""",
    "formed": """<form id=page><div class=top>{menu}</div><div class=main><h2>{title}</h2>{body}
        </div><div class=comments>{comments}</div><div class=bottom>{fixed}</div></form>""",
    "columns": """<div id=top>{menu}</div><div class="content-sidebar-wrap"><div class=story>{body}
        </div><div class=sidebar>{teaser}</div></div><div class=comments>{comments}</div>""",
    "custom": """<site-nav>{menu}</site-nav><main><cookie-notice>{small}</cookie-notice>
        <h1>{title}</h1>{body}<inline-ad>{small}</inline-ad><user-comments>{comments}
        </user-comments></main>""",
    "inline": """<nav>{menu}</nav><article><h1>{title}</h1><span class="ad"><span>Ad</span>{small}
        </span>{body}<p><span hidden>{small}</span></p><ins class="ad">{small}</ins></article>""",
    "subheaded": """<header><h1>Site</h1>{menu}</header><article><header><h2>{title}</h2></header>
        <div class=entry>{body}</div><div class=rm>{comments}</div></article>""",
    "captioned": """<nav>{menu}</nav><article><h1>{title}</h1><div class=bd>{body}</div>
        <div class=rm><h3>Readers say</h3>{comments}</div></article>""",
    "compound": """<div id=topnav>{menu}</div><article><h1>{title}</h1><div class=adbox><p>{small}
        </div>{body}<ol class=commentlist><li><p>{small}</p></ol></article>""",
}

_BLOCK_TEMPLATES = [
    "<p>{}</p>",
    "<p>{}</p>",
    "<p><b>{}</b>",
    "<h2>{}</h2>",
    "<ul><li>{}<li>{}</ul>",
    "<blockquote><p>{}</p></blockquote>",
    "<table><tr><td>{}</td><td>{}</td></tr></table>",
]


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a generated page and its expected article text."""
    rng = random.Random(seed)
    article_lines = []

    def make_sentence(max_words: int) -> str:
        return generate_text(rng.getrandbits(32), rng.randint(3, max_words))

    def add_article_line(max_words: int) -> str:
        article_lines.append(f"{make_sentence(max_words)} <&>")
        return escape(article_lines[-1]).replace(" ", rng.choice([" ", "\n  "]))

    def render_block(template: str) -> str:
        max_words = 80 if "<p>" in template else 8
        return template.format(
            *(add_article_line(max_words) for _ in range(template.count("{}")))
        )

    links = "".join(
        f'<li><a href="/{n}">{make_sentence(3)}</a>' for n in range(rng.randint(2, 7))
    )
    comment_template = '<div class="it"><span>{}</span><p>{}</p></div>'
    parts = {
        "title": add_article_line(8) if "{title}" in LAYOUTS[layout] else "",
        "body": "".join(
            map(
                render_block,
                [
                    _BLOCK_TEMPLATES[0],
                    *rng.choices(_BLOCK_TEMPLATES, k=rng.choice([0, 4, 9])),
                ],
            )
        ),
        "menu": f"<ul>{links}</ul>",
        "notice": rng.choice(
            ["", '<div class="cookie-banner"><p>We use cookies.</p></div>']
        ),
        "comments": "".join(
            comment_template.format(make_sentence(3), make_sentence(60))
            for _ in range(rng.randint(0, 6))
        ),
        "teaser": f"<h3>More</h3><p>{make_sentence(20)}</p><ul>{links}</ul>",
        "small": make_sentence(15),
        "fixed": generate_text(0, 60),
    }
    head = f'<title>{make_sentence(5)}</title><script>var end = "</p>{seed}";</script>'
    body = LAYOUTS[layout].format(n=seed, **parts)
    return (
        f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>",
        "\n".join(article_lines),
    )
