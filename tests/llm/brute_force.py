"""Plain versions of what the operators compute, for small inputs."""


def least_reachable(nodes, linked):
    """For each node the least one reachable over pairs that are ``linked``."""
    found, left = {}, sorted(nodes)
    for start in sorted(nodes):
        if start in found:
            continue
        found[start], reached = start, [start]
        while reached:
            at = reached.pop()
            new = [n for n in left if n not in found and linked(at, n)]
            found.update(dict.fromkeys(new, start))
            reached += new
    return found
