"""Write ranked text reports for one keyword or hashtag. Each job returns the rows it wrote."""

from pyspark.sql import DataFrame

from tagtide.analyses import geography, hashtags, keywords
from tagtide.operators.stop_list import StopList
from tagtide.sinks.reports import write_counts
from tagtide.storage.paths import SharedPath
from tagtide.storage.scratch import checkpoint_reliably


def keyword_ranked_words(
    posts: DataFrame, stop: StopList, keyword: str, output: str
) -> DataFrame:
    """All words used with the keyword, as ``output/ranked-words``."""
    words = keywords.keyword_ranked_words(posts, stop, keyword)
    write_counts(words, "word", output, "ranked-words")
    return words


def keyword_countries(
    posts: DataFrame, stop: StopList, keyword: str, output: str
) -> DataFrame:
    """The countries that use the keyword, as ``output/keyword-countries``."""
    countries = geography.keyword_countries(posts, stop, keyword)
    write_counts(countries, "country", output, "keyword-countries")
    return countries


def hashtag_top_words(
    posts: DataFrame, stop: StopList, hashtag: str, output: str
) -> DataFrame:
    """The commonest words of the posts with the hashtag, as ``output/hashtag-words``."""
    top_words = checkpoint_reliably(hashtags.top_words_of_hashtag(posts, stop, hashtag))
    write_counts(top_words, "word", output, "hashtag-words")
    return top_words


def top_words_if_hashtag_seen(
    posts: DataFrame, stop: StopList, hashtag: str, output: str
) -> DataFrame:
    """Write the most frequent words across all posts to ``output/top-words``.

    If the hashtag never occurs, no report is written and any previous report is moved aside.
    """
    top_words = checkpoint_reliably(hashtags.top_words_if_seen(posts, stop, hashtag))
    if top_words.isEmpty():
        root = SharedPath(posts.sparkSession, output)
        (root / "top-words").set_aside(root)
    else:
        write_counts(top_words, "word", output, "top-words")
    return top_words
