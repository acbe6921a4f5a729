"""Extract ancestor, text and position features from each block of a page for the labelling model."""

from collections import Counter

from jornada.llm.html_blocks import Block, Element

# Edge kinds between consecutive blocks: same container, adjacent container, unrelated container, or crossing the
# boundary of the page's core (the densest container and the headline's container, excluding boilerplate).
N_EDGE_KINDS = 4


def extract_block_features(
    blocks: list[Block], title: str
) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and the kind of edge linking it to the previous block."""
    candidates = [block for block in blocks if not block.is_furniture]
    landmark = next(
        (
            tag
            for tag in ("article", "main")
            if any(tag in block.element.tags for block in candidates)
        ),
        None,
    )
    has_content_area = any("content" in block.element.areas for block in candidates)
    headline = next(
        (block for block in candidates if block.element.block_tag == "h1"), None
    )
    densest = _densest_container(candidates, headline)
    article_blocks = [block for block in candidates if block.element.article]
    lead_block = max(
        article_blocks,
        key=lambda block: (block is headline, densest in block.element.containers),
        default=None,
    )

    def classify_region(element: Element) -> str:
        if (
            element.article
            and lead_block
            and element.article != lead_block.element.article
        ):
            return "in another article"
        if landmark:
            return "in landmark" if landmark in element.tags else "outside"
        return (
            "unmarked"
            if not has_content_area
            else "named" if "content" in element.areas else "outside"
        )

    features = []
    edges = []
    prev_containers = ()
    was_core = False
    position = "before" if headline else "none"
    for block in blocks:
        element, text, region = (
            block.element,
            block.text,
            classify_region(block.element),
        )
        position = (
            "at" if block is headline else "after" if position == "at" else position
        )
        depth = (
            min(element.containers.index(densest), 2)
            if densest in element.containers
            else None
        )
        with_headline = (
            bool(headline) and headline.element.containers[0] in element.containers
        )
        link_feature = f"links={round(block.link_share * 3)}"
        boilerplate_feature = f"furniture={block.is_furniture}"
        # Cross these features with the region, since their meaning depends on how the page marks up its article.
        region_features = [
            f"words={min((text.count(' ') + 1).bit_length(), 7)}",
            f"sentence={text[-1] in '.!?。'}",
            f"copyright={'©' in text}",
            f"densest={depth}",
            f"densest={depth}, tag={element.block_tag}",
            f"with headline={with_headline}",
            f"headline={position}",
            boilerplate_feature,
        ]
        features.append(
            [
                *(f"under={tag}" for tag in sorted(element.tags)),
                *(f"area={area}" for area in sorted(element.areas)),
                *(f"{region}, {feature}" for feature in region_features),
                f"nearest area={element.nearest_area}",
                f"tag={element.block_tag}",
                f"tag={element.block_tag}, {link_feature}",
                f"in title={len(text) > len(title) / 2 and text in title}",
                link_feature,
                boilerplate_feature,
            ]
        )
        containers = element.containers[:2]
        is_core = (with_headline or depth is not None) and not block.is_furniture
        distance = (
            0
            if containers[:1] == prev_containers[:1]
            else 1 if set(containers) & set(prev_containers) else 2
        )
        edges.append(distance if is_core == was_core else N_EDGE_KINDS - 1)
        prev_containers, was_core = containers, is_core
    return features, edges


def _densest_container(blocks: list[Block], headline: Block | None) -> int | None:
    """Return the container with the most non-link text, directly or one level down, boosting the headline's."""
    scores = Counter()
    for block in blocks:
        for level, container in enumerate(block.element.containers[:2]):
            scores[container] += (
                len(block.text) * (1 - block.link_share) / (1 + 1.5 * level)
            )
    if headline:
        scores[headline.element.containers[0]] *= 2
    return max(scores, key=scores.get, default=None)
