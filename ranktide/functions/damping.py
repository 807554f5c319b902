"""The damped update of the random-surfer model (Page, Brin, Motwani and Winograd, 1999)."""

from pyspark.sql import Column

DAMPING = 0.85


def check_damping(damping: float) -> None:
    """Raise unless ``damping`` is a probability."""
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")


def uniform_share(count: int) -> float:
    """One of ``count`` equal shares, or 0 when there is nobody to share among."""
    return 1 / count if count else 0.0


def teleport_mass(
    dangling_mass: Column | float, damping: Column | float
) -> Column | float:
    """The rank that moves by jumps in one iteration.

    The surfer follows a link with probability ``damping``. Otherwise, and always from a dangling
    vertex, the surfer jumps.
    """
    return 1 - damping + damping * dangling_mass


def damped_rank(
    inflow: Column,
    jump: Column | float,
    jumping: Column | float,
    damping: Column | float,
) -> Column:
    """The next rank of a vertex that gets the share ``jump`` of the ``jumping`` mass."""
    return jump * jumping + damping * inflow


def base_rank(
    vertex_count: int, dangling_mass: float, damping: float = DAMPING
) -> float:
    """The rank of a vertex that nothing links to."""
    return uniform_share(vertex_count) * teleport_mass(dangling_mass, damping)
