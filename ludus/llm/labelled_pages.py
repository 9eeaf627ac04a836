"""Labelled web pages from which the main-text model learns.

The pages are made up for this purpose. ``data-main`` says whether an element
belongs to the main text; elements without it follow their parent.
"""

_S = "Some plain sentence of the story, long enough to look like prose, follows here. It goes on, with more detail."

LABELLED_PAGES = [
    f"""<html><head><title>News</title></head><body><header data-main=0><a href=/>Site</a><p>Slogan</p></header>
    <nav data-main=0><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav>
    <main data-main=1><article><h1>Title</h1><p>{_S}</p><p>{_S}</p><ul><li>First point, in short</li><li>Second point</li></ul>
    <blockquote><p>{_S}</p></blockquote><p>Short.</p></article></main>
    <aside data-main=0><h2>Related</h2><ul><li><a href=/c>Other story</a></li></ul><p>More for you</p></aside>
    <footer data-main=0><p>Copyright</p><a href=/d>Terms</a></footer></body></html>""",
    f"""<html><body><div class="cookie-notice" data-main=0><p>We use cookies, as all sites do.</p><button>Accept</button></div>
    <div id="header" data-main=0><div class="logo">Site</div><div class="menu"><a href=/a>One</a><a href=/b>Two</a></div></div>
    <div class="content" data-main=1><h1>Title</h1><div class="post-body"><p>{_S}</p><p>{_S}</p><h2>Part</h2><p>{_S}</p>
    <table><tr><td>Cell</td><td>12</td></tr></table><pre>code</pre></div></div>
    <div class="sidebar" data-main=0><div class="widget"><p>Popular</p><a href=/c>Read this</a></div></div>
    <div class="comments" data-main=0><h3>Comments</h3><div class="comment"><p>{_S}</p></div><div class="comment"><p>Nice.</p></div></div>
    <div id="footer" data-main=0>Copyright</div></body></html>""",
    f"""<html><body><nav data-main=0><a href=/a>One</a></nav><div class="ad" data-main=0>{_S}</div>
    <article data-main=1><h1>Title</h1><p>{_S}</p><div class="ad advert" data-main=0>{_S}</div><p>{_S}</p>
    <figure><figcaption>What the picture shows</figcaption></figure><p>{_S}</p>
    <section class="comments" id="comments" data-main=0><h2>Reader comments</h2><ol><li><p>{_S}</p></li><li><p>{_S}</p></li></ol></section></article>
    <form data-main=0 class="newsletter"><label>Mail</label><p>Subscribe to our letter, it is free.</p></form>
    <footer data-main=0>{_S}</footer></body></html>""",
    f"""<html><body><div class="banner promo" data-main=0><p>Sale today, do not miss it.</p></div>
    <div class="main-content article" data-main=1><h1>Title</h1><p>{_S}</p><dl><dt>Term</dt><dd>{_S}</dd></dl><p>{_S}</p>
    <div class="share social" data-main=0><a href=/s>Share</a></div><div class="related" data-main=0><a href=/r>Next</a></div></div>
    <div role="complementary" class="sponsored" data-main=0><p>{_S}</p></div>
    <div role="navigation" class="breadcrumb pagination" data-main=0><a href=/a>1</a><a href=/b>2</a></div>
    <div role="dialog" class="popup modal consent" data-main=0><p>{_S}</p></div></body></html>""",
    f"""<html><body><header class="site-header" data-main=0><h1><a href=/>Site</a></h1></header>
    <article class="story entry" data-main=1><header data-main=1><h1>Title</h1></header><section><h2>Part</h2><p>{_S}</p><p>{_S}</p></section>
    <section><p>{_S}</p></section><footer data-main=0><p>Filed under news</p></footer></article>
    <aside class="notice alert" data-main=0><p>{_S}</p></aside><footer data-main=0><ul><li><a href=/x>Imprint</a></li></ul></footer></body></html>""",
    f"""<html><body><article data-main=1><h1>Title</h1><p>{_S}</p><p>{_S}</p><p>{_S}</p><p>{_S}</p>
    <div id="comments" class="comments reader-comments" data-main=0><h2>Comments</h2><p>{_S}</p><p>{_S}</p>
    <div class="comment reply"><p>{_S}</p></div><div class="comment"><p>{_S}</p></div></div></article>
    <section class="comments discussion" data-main=0><h2>Comments</h2><p>{_S}</p><ul class="comment-list"><li class="comment">{_S}</li>
    <li class="comment">{_S}</li></ul></section><div class="comment responses" data-main=0><p>{_S}</p></div></body></html>""",
    # Pages whose elements have no telling names.
    f"""<html><body><div data-main=1><h1>Title</h1><p>{_S}</p><p>{_S}</p></div></body></html>""",
    f"""<html><body data-main=1><p>{_S}</p></body></html>""",
    f"""<html><body data-main=1><div>{_S}</div></body></html>""",
    f"""<html><body data-main=1>{_S}</body></html>""",
    f"""<p data-main=1>{_S}</p>""",
    f"""<div data-main=1>{_S}</div>""",
    f"""<div data-main=1><p>{_S}</p></div>""",
    f"""<html><body data-main=1><h1>Title</h1><p>{_S}</p><p>{_S}</p><p>Short.</p></body></html>""",
    f"""<html><body><div data-main=0><a href=/a>Home</a> <a href=/b>News</a> <a href=/c>Sport</a></div>
    <div data-main=1><div><h2>Title</h2><div>{_S}</div><div>{_S}</div></div></div>
    <div data-main=0><a href=/d>Terms</a> <a href=/e>Imprint</a></div></body></html>""",
    f"""<html><body><main data-main=1><h1>Title</h1><details><summary>Part</summary><p>{_S}</p></details><details><p>{_S}</p></details></main></body></html>""",
    f"""<html><body><div data-main=1><h1>Title</h1><p>{_S}</p><p>{_S}</p><form data-main=0><p>Subscribe to our letter, it is free.</p><div>Mail</div></form>
    <p>{_S}</p></div><div id="disqus_thread" data-main=0><p>{_S}</p><p>Nice.</p></div></body></html>""",
    f"""<html><body><article data-main=1><p>{_S}</p><form data-main=0><fieldset><p>{_S}</p><p>Name</p></fieldset></form><p>{_S}</p></article>
    <div id="disqus_thread" data-main=0><div>{_S}</div></div></body></html>""",
    f"""<html><body><article data-main=1><h1>Title</h1><p>{_S}</p><form data-main=0><p>Your name</p></form><p>{_S}</p><form data-main=0><p>{_S}</p></form>
    <form data-main=0><div>Search</div></form></article><form data-main=0><p>Search the site</p></form></body></html>""",
    f"""<html><body><main data-main=1><form data-main=0><p>{_S}</p><p>Send</p></form><p>{_S}</p><form data-main=0>Mail</form></main></body></html>""",
]
