"""Train the block labeller on generated pages: ``python -m starwright.llm.train_html_text``.

The pages are made up. Their layouts, tag names and class names vary as those of real sites do, and
their words are random, so that the labeller learns structure and not one site or language.
"""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np

from starwright.llm.html_text import (
    PATH_FEATURES, WEIGHTS_FILE, WORD_FEATURES, BlockLabeller, Block, block_features, lstm, mean_rows, read_blocks, sigmoid,
)

PATH_SIZE, WORD_SIZE, STATE = 16, 6, 16

#: Tags and class names that wrap each part of a page that is not the article.
PARTS = {
    "menu": ("nav div ul header", "nav menu navbar topnav main-menu breadcrumbs navigation", "Home News About Contact Login Search Products More Archive"),
    "header": ("header div", "header site-header masthead banner top logo", "Welcome Blog Daily Journal Subscribe Today"),
    "footer": ("footer div", "footer site-footer copyright legal bottom", "Copyright © Privacy Terms Imprint Rights reserved"),
    "sidebar": ("aside div section", "sidebar related widget recent popular side-column aside recommended", "Related Popular Recent Posts Tags Read more"),
    "notice": ("div section", "cookie notice consent alert gdpr popup newsletter cookie-banner", "We use cookies Accept Settings newsletter consent"),
    "advert": ("div aside section", "ad ads advert sponsored promo ad-banner advertisement", "Advertisement Sponsored Buy now Offer"),
    "form": ("form div", "form search login signup contact-form subscribe", "Name Email Send Submit Password Search"),
    "comments": ("section div ol", "comments comment-list discussion replies responses comment", "Reply Comments says Report commented ago"),
    "share": ("div ul", "share social tags author-box meta pagination", "Share Tweet Facebook Next Previous"),
}
ARTICLE = ("article main div section", "article post content entry-content story main-text post-body text body-copy")


class Pages:
    def __init__(self, seed: int) -> None:
        self.draw = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        syllables = "an the or ion der sch ein que ment la os ado ти на ен 東 ka no re st wh é ü ä ß".split()
        n = self.draw.randint(low, high)
        return " ".join("".join(self.draw.choices(syllables, k=self.draw.randint(1, 4))) for _ in range(n))

    def sentences(self, low: int, high: int) -> str:
        if self.draw.random() < 0.06:  # a long text may have few different words
            return f"{self.words(1, 2)}. " * self.draw.choice([3, 20, 80])
        return " ".join(self.words(1, 18).capitalize() + self.draw.choice(". . . ? ! ,".split()) for _ in range(self.draw.randint(low, high)))

    def wrap(self, tags: str, names: str, inner: str, bare: float = 0.25) -> str:
        tag = self.draw.choice(tags.split())
        name = f' {self.draw.choice(["class", "class", "id"])}="{self.draw.choice(names.split())}"'
        return f"<{tag}{'' if tag not in ('div', 'section', 'ul', 'ol') and self.draw.random() < 0.6 or self.draw.random() < bare * 0.1 else name}>{inner}</{tag}>"

    def part(self, kind: str) -> str:
        tags, names, hints = PARTS[kind]

        def phrase() -> str:
            return " ".join(self.draw.choices(hints.split(), k=2)) if self.draw.random() < 0.4 else self.words(1, 4)

        form = self.draw.random()
        if kind in ("comments", "advert", "notice", "footer", "sidebar") and form < 0.6:
            inner = "".join(self.draw.choice(["<p>{}</p>", "{}", "<div>{}</div>", "<li>{}</li>"]).format(self.sentences(1, self.draw.choice([3, 3, 12]))) for _ in range(self.draw.choice([1, 1, 2, 5])))
        elif form < 0.9:
            inner = "<ul>" + "".join(f'<li><a href="/x">{phrase()}</a></li>' for _ in range(self.draw.randint(2, 8))) + "</ul>"
        else:
            inner = phrase()
        return self.plain(self.wrap(tags, names, self.plain(inner, self.draw.choice([0, 0, 2, 8]))), self.draw.choice([0, 0, 3]))

    def plain(self, inner: str, most: int) -> str:
        """Wrap in up to ``most`` elements that say nothing about their content."""
        for _ in range(self.draw.randint(0, most)):
            tag = self.draw.choice(["div", "div", "section"])
            inner = f"<{tag}>{inner}</{tag}>"
        return inner

    def page(self) -> tuple[str, set[str]]:
        """A page and the texts of its article's blocks."""
        title, body, texts = self.words(2, 10), [], set()
        if self.draw.random() < 0.8:
            body.append(f"<h1>{title}</h1>")
            texts.add(title)
        for _ in range(self.draw.choice([1, 2, 4, 8, 15, 30])):
            kind = self.draw.random()
            text = (self.sentences(1, 6) if kind < 0.85 else self.words(1, 6)).strip()
            texts.add(text)
            form = "<p>{}</p>" if kind < 0.7 else self.draw.choice(["<p><b>{}<br>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<li>{}</li>", "<p>{}", "<pre>{}</pre>", "<td>{}</td>"])
            body.append(self.plain(form.format(text), self.draw.choice([0, 0, 0, 2])))
            if self.draw.random() < 0.04:
                body.append(self.part(self.draw.choice(["advert", "share", "sidebar", "form"])))
        article = self.plain("".join(body), self.draw.choice([0, 0, 3, 8]))
        for _ in range(self.draw.choice([0, 1, 1, 1, 1, 2])):
            article = self.plain(self.wrap(*ARTICLE, article), self.draw.choice([0, 0, 2]))
        if self.draw.random() < 0.3:
            article = self.wrap("div main", "wrapper content page container layout", article)
        before = [self.part(k) for k in ("notice", "header", "menu", "advert") if self.draw.random() < 0.6]
        after = [self.part(k) for k in ("share", "comments", "sidebar", "form", "advert", "footer") if self.draw.random() < 0.5]
        rare = self.draw.random()
        if rare < 0.05:
            article, texts = "", set()
        elif rare < 0.15:  # a page that is nothing but its article
            before = after = []
        elif rare < 0.35:
            before.append(self.part("sidebar"))
        return f"<html><head><title>{title}</title></head><body>{''.join(before)}{article}{''.join(after)}</body></html>", texts


def samples(n: int, seed: int) -> list[tuple[list[Block], np.ndarray]]:
    pages, out = Pages(seed), []
    for _ in range(n):
        html, texts = pages.page()
        blocks = read_blocks(html)
        if blocks:
            out.append((blocks, np.array([b.text in texts for b in blocks], dtype=np.float32)))
    return out


def lstm_gradients(x, mask, w, steps, d_states):
    """Gradients of an LSTM's weights, bias and inputs, given those of its states."""
    size = w.shape[1] // 4
    dw, dx = np.zeros_like(w), np.zeros_like(x)
    db, dh_next, dc_next = np.zeros(w.shape[1], w.dtype), 0.0, 0.0
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, c, (h_before, c_before) = steps[t]
        dh, tanh_c = d_states[t] + dh_next, np.tanh(c)
        live = mask[t]
        dc = dc_next + np.where(live, dh * o * (1 - tanh_c**2), 0)
        gates = np.concatenate((dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)), axis=1) * live
        dw[:-size] += x[t].T @ gates
        dw[-size:] += h_before.T @ gates
        db += gates.sum(axis=0)
        dx[t] = gates @ w[:-size].T
        dh_next = np.where(live, gates @ w[-size:].T, dh)
        dc_next = np.where(live, dc * f, dc)
    return dw, db, dx


def train(pages: int = 5000, epochs: int = 5, batch: int = 50, seed: int = 1) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    inputs = PATH_SIZE + WORD_SIZE + 6
    shapes = {"paths": (PATH_FEATURES, PATH_SIZE), "words": (WORD_FEATURES, WORD_SIZE), "forward": (inputs + STATE, 4 * STATE),
              "backward": (inputs + STATE, 4 * STATE), "out": (2 * STATE, 1)}
    w = {name: draw.normal(0, 0.3 if name in ("paths", "words") else 0.15, shape) for name, shape in shapes.items()}
    w |= {"forward_bias": np.zeros(4 * STATE), "backward_bias": np.zeros(4 * STATE), "out_bias": np.zeros(1)}
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in w.items()}
    data = sorted(samples(pages, seed), key=lambda s: len(s[0]))
    features = [block_features(blocks) for blocks, _ in data]
    step = 0
    for epoch in range(epochs):
        for start in draw.permutation(range(0, len(data), batch)):
            chosen = range(start, min(start + batch, len(data)))
            paths, words = ([ids for i in chosen for ids in features[i][k]] for k in (0, 1))
            sizes = np.array([len(data[i][0]) for i in chosen])
            mask = np.arange(sizes.max())[:, None] < sizes
            x = np.zeros((*mask.shape, inputs))
            x.transpose(1, 0, 2)[mask.T] = np.concatenate((mean_rows(w["paths"], paths), mean_rows(w["words"], words), np.concatenate([features[i][2] for i in chosen])), axis=1)
            target = np.zeros(mask.shape)
            target.T[mask.T] = np.concatenate([data[i][1] for i in chosen])
            live = mask[:, :, None]
            ahead, steps_ahead = lstm(x, live, w["forward"], w["forward_bias"])
            back, steps_back = lstm(x[::-1], live[::-1], w["backward"], w["backward_bias"])
            states = np.concatenate((ahead, back[::-1]), axis=2)
            error = (sigmoid((states @ w["out"])[:, :, 0] + w["out_bias"]) - target) * mask / mask.sum()
            d_states = error[:, :, None] * w["out"][:, 0]
            grads = {"out": np.einsum("tbs,tb->s", states, error)[:, None], "out_bias": error.sum(keepdims=True)[0]}
            grads["forward"], grads["forward_bias"], dx = lstm_gradients(x, live, w["forward"], steps_ahead, d_states[:, :, :STATE])
            grads["backward"], grads["backward_bias"], dx_back = lstm_gradients(x[::-1], live[::-1], w["backward"], steps_back, d_states[::-1, :, STATE:])
            d_blocks = (dx + dx_back[::-1]).transpose(1, 0, 2)[mask.T]
            for name, ids, part in (("paths", paths, d_blocks[:, :PATH_SIZE]), ("words", words, d_blocks[:, PATH_SIZE : PATH_SIZE + WORD_SIZE])):
                counts = np.array([len(i) for i in ids])
                grads[name] = np.zeros_like(w[name])
                np.add.at(grads[name], np.concatenate(ids), np.repeat(part / counts[:, None], counts, axis=0))
            step += 1
            for name, grad in grads.items():
                first, second = moments[name]
                first += 0.1 * (grad - first)
                second += 0.01 * (grad**2 - second)
                w[name] -= 0.01 * 0.5**epoch * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return {name: value.astype(np.float16) for name, value in w.items()}


def accuracy(weights: dict[str, np.ndarray], pages: int = 400, seed: int = 99) -> float:
    """The share of blocks labelled right on pages that were not trained on."""
    held_out = samples(pages, seed)
    labels = BlockLabeller(weights).label([blocks for blocks, _ in held_out])
    return float(np.mean(np.concatenate([found == (own > 0) for found, (_, own) in zip(labels, held_out)])))


if __name__ == "__main__":
    trained = train()
    np.savez_compressed(Path(__file__).with_name(WEIGHTS_FILE), **trained)
    print(f"held-out accuracy {accuracy(trained):.4f}")
