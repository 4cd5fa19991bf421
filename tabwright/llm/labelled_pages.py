"""Made-up web pages whose main text is marked, to train the extractor of main text.

An element with the attribute ``main`` belongs to the article with everything inside it, except for
elements with the attribute ``other``. The pages cover layouts, not subjects, so their words are few.
"""

PARAGRAPH = "Some longer sentence of the article, with commas, that goes on for a while and then ends."
SHORT = "Short text."
MENU = "<ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li><li><a href=/c>About us</a></li></ul>"
FORM = "<form><label>Your mail</label><input><button>Subscribe</button></form>"
NOTICE = "<p>We use cookies to improve this site. By going on you accept them.</p><button>Accept</button>"
REMARKS = "<h3>Comments</h3><div class=comment><p>I liked this, thanks for writing it.</p></div><div class=comment><p>No.</p></div>"
BODY = f"<h1>A title</h1><p>{PARAGRAPH}</p><p>{SHORT}</p><h2>Part</h2><p>{PARAGRAPH}</p><ul><li>{SHORT}</li><li>{PARAGRAPH}</li></ul>"
QUOTES = f"<p>{SHORT}</p><blockquote><p>{PARAGRAPH}</p></blockquote><pre>{SHORT}</pre><table><tr><td>{SHORT}</td><td>1</td></tr></table>"

LABELLED_PAGES = [
    f"<body><nav>{MENU}</nav><div class=ad>{PARAGRAPH}</div><article main>{BODY}</article><footer>{SHORT}</footer></body>",
    f"<body><header><div class=logo>Site</div>{MENU}</header><main main>{BODY}{QUOTES}</main><aside class=sidebar>{MENU}<p>{PARAGRAPH}</p></aside><footer>{MENU}</footer></body>",
    f"<body><div id=header>{MENU}</div><div id=content main><div class=post>{BODY}</div></div><div id=sidebar><h3>Latest</h3>{MENU}</div><div id=footer><p>{SHORT}</p></div></body>",
    f"<body><div class=cookie-notice>{NOTICE}</div><div class=menu>{MENU}</div><article main><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p><div class=advert other><p>{SHORT}</p></div><p>{SHORT}</p></article><section class=comments>{REMARKS}</section></body>",
    f"<body><nav class=breadcrumb>{MENU}</nav><article main><header><h1>A title</h1></header><div class=entry-content>{BODY}</div><aside class=related other>{MENU}</aside><footer other><p>Filed under news</p></footer></article>{FORM}<footer>{SHORT}</footer></body>",
    f"<body><div class=wrapper><div class=banner><p>{SHORT}</p></div><div class=article-body main>{QUOTES}<p>{PARAGRAPH}</p></div><div class=newsletter>{FORM}</div><div id=comments>{REMARKS}</div></div></body>",
    f"<body><div class=top-bar>{MENU}</div><div class=text main><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div><div class=share>{MENU}</div><div class=promo>{PARAGRAPH}</div><div class=copyright>{SHORT}</div></body>",
    f"<body><nav>{MENU}</nav><section class=notice role=alert>{NOTICE}</section><article main><section>{BODY}</section><section><p>{PARAGRAPH}</p></section></article><div class=ad><p>{PARAGRAPH}</p></div><footer><p>{PARAGRAPH}</p></footer></body>",
    f"<body><article main><p>{SHORT}</p></article><aside><p>{PARAGRAPH}</p></aside><footer>{SHORT}</footer></body>",
    f"<body main><p>{PARAGRAPH}</p><p>{SHORT}</p><div>{PARAGRAPH}</div></body>",
]
