"""Small web pages with their main text marked, from which the page labeller learns.

``data-main="1"`` marks an element as main text and ``data-main="0"`` as anything else;
elements without a mark take that of the element around them.
"""

LABELLED_PAGES = [
    """<html><head><title>Tide tables</title></head><body data-main="0">
    <header><a href="/">Harbour news</a></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Boats</a></li></ul></nav>
    <div class="ad">Buy rope now.</div><article data-main="1"><h1>Tide tables for May</h1><p>High water comes an hour later each day.</p>
    <p>Small <b>boats</b> should wait for the <a href="/x">second bell</a> before they leave.<br>Larger ones may go.</p></article>
    <footer>&copy; Harbour news</footer></body></html>""",
    """<html><body data-main="0"><div id="menu"><a href="/1">Start</a> <a href="/2">Contact</a></div>
    <div class="cookie-notice"><p>We use cookies on this site.</p><button>Accept</button></div>
    <main data-main="1"><div class="content"><h1>Growing beans</h1><p>Beans need a warm bed and a stick to climb.</p>
    <ul><li>Soak them overnight.</li><li>Plant them a hand apart.</li></ul><p>Water them in the morning.</p></div></main>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/3">Peas</a></li></ul></aside>
    <section class="comments" id="comments"><h2>Comments</h2><div class="comment"><p>Mine never grew, sadly, though I tried it twice.</p></div></section>
    <footer><p>All rights reserved.</p></footer></body></html>""",
    """<html><body data-main="0"><header class="site-header"><h1>The Daily Loaf</h1></header>
    <div class="post" data-main="1"><h2>Rye bread in a day</h2><p>Mix the flour with warm water.</p><div class="advert banner" data-main="0"><span>Ovens at half price</span></div>
    <p>Let it rest until it has doubled.</p><blockquote><p>Patience is the fourth ingredient.</p></blockquote>
    <form data-main="0"><label>Your mail</label><input><button>Subscribe</button></form><p>Bake it for an hour.</p></div>
    <div class="related"><h3>Related</h3><p><a href="/9">Wheat bread</a></p></div><div class="share social"><a href="/s">Share</a></div>
    <div class="footer">Imprint</div></body></html>""",
    """<html><body data-main="0"><nav class="breadcrumb"><a href="/">Home</a> <span>Maps</span></nav>
    <article data-main="1"><section><h1>Reading contour lines</h1><figure><img><figcaption>A hill seen from above.</figcaption></figure>
    <p>Lines that lie close together mean a steep slope.</p><table><tr><th>Gap</th><th>Slope</th></tr><tr><td>1 mm</td><td>steep</td></tr></table></section>
    <section><h2>Valleys</h2><p>In a valley the lines point uphill.</p><pre><code>gap = rise / slope</code></pre><ol><li><p>Find the stream.</p></li></ol></section>
    <aside data-main="0"><p>Get our newsletter with maps every week.</p></aside>
    <div class="comments" data-main="0"><ul><li><p>Thanks, this helped me a lot on our walk.</p></li></ul></div></article>
    <div class="promo sponsored"><p>Boots for every hill.</p></div><footer><ul><li><a href="/i">About</a></li></ul></footer></body></html>""",
    """<html><body data-main="0"><div class="notice alert"><p>The site will be closed on Sunday.</p></div><div class="nav menu"><ul><li><a href="/q">News</a></li></ul></div>
    <div id="main" class="article entry" data-main="1"><div><h1>How clocks were set</h1><p>Every town kept its own noon.</p><p><i>Railways</i> changed that.</p></div><div class="text body"><p>One time ruled the line.</p><dl><dt>Noon</dt><dd>When the sun is highest.</dd></dl></div></div>
    <div class="sidebar widget"><div class="ads"><p>Watches, new and old.</p></div></div>
    <form class="search"><p>Search this site</p><select><option>All</option></select></form><div class="copyright footer"><span>&copy; Clocks</span></div></body></html>""",
    """<html><body data-main="1"><h1>Wells</h1><p>A well is dug where the grass stays green.</p><p>Line it with stone.</p><div class="footer" data-main="0"><p>Written in spring.</p></div></body></html>""",
    """<html><body data-main="0"><p class="banner">Win a trip today.</p><article data-main="1"><h1>Salt</h1><p>Salt was once worth its weight.</p><p>Roads were named after it.</p></article>
    <section class="comment-list reviews"><article class="comment"><p>I did not know that about roads.</p></article></section><div class="popup modal"><p>Stay a while and subscribe.</p></div></body></html>""",
]
