"""Allowed event types for each layer and the mapping from event type to category."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Event types retained by the silver job.
SILVER_TYPES = (
    "PushEvent",
    "CreateEvent",
    "ReleaseEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "PullRequestReviewEvent",
    "PullRequestReviewCommentEvent",
)

# Event types accepted by the warehouse data tests. This list has PullRequestEvent where the
# silver list has PullRequestReviewEvent; the tests intentionally surface that mismatch.
WAREHOUSE_TYPES = (
    "PushEvent",
    "CreateEvent",
    "ReleaseEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "PullRequestEvent",
    "PullRequestReviewCommentEvent",
)

# Event types by category.
CATEGORY_TYPES = {
    "Code": ("PushEvent", "CreateEvent", "ReleaseEvent"),
    "PR": ("PullRequestEvent", "PullRequestReviewCommentEvent"),
    "Issue": ("IssuesEvent", "IssueCommentEvent"),
}
OTHER_CATEGORY = "Other"
CATEGORIES = (*CATEGORY_TYPES, OTHER_CATEGORY)


def category_of(event_type: Column) -> Column:
    """Map an event type to its category. Unlisted and null types map to ``Other``."""
    category = lit(OTHER_CATEGORY)
    for name, types in reversed(CATEGORY_TYPES.items()):
        category = when(event_type.isin(*types), name).otherwise(category)
    return category


def fact_category(event_type: Column) -> Column:
    """Return a fact row's category, or null for a null type, which matches no dimension row."""
    return when(event_type.isNotNull(), category_of(event_type))
