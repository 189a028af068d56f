-- The moving fixes that have a course, with their velocity in metres per second.
SELECT *, sog * (1852 / 3600) * sin(radians(cog)) AS east,
       sog * (1852 / 3600) * cos(radians(cog)) AS north
FROM moving_fixes
WHERE cog >= 0 AND cog < 360
