-- For each object of a payload, by its path: the names of the fields that are read, and their kinds.
WITH listed(parent, kind, names) AS (VALUES
    ('teams', 'list', 'teams'),
    ('teams.teams[]', 'id', 'id'),
    ('teams.teams[]', 'text', 'name abbreviation'),
    ('teams.teams[]', 'object', 'conference division'),
    ('teams.teams[]', 'year', 'firstYearOfPlay'),
    ('teams.teams[].conference', 'text', 'name'),
    ('teams.teams[].division', 'text', 'name'),
    ('schedule', 'list', 'dates'),
    ('schedule.dates[]', 'day', 'date'),
    ('schedule.dates[]', 'list', 'games'),
    ('schedule.dates[].games[]', 'id', 'gamePk'),
    ('schedule.dates[].games[]', 'object', 'teams status venue'),
    ('schedule.dates[].games[].teams', 'object', 'home away'),
    ('schedule.dates[].games[].teams.SIDE', 'object', 'team'),
    ('schedule.dates[].games[].teams.SIDE', 'measure', 'score'),
    ('schedule.dates[].games[].teams.SIDE.team', 'id', 'id'),
    ('schedule.dates[].games[].status', 'text', 'abstractGameState'),
    ('schedule.dates[].games[].venue', 'text', 'name'),
    ('boxscore', 'object', 'teams'),
    ('boxscore.teams', 'object', 'home away'),
    ('boxscore.teams.SIDE', 'object', 'teamStats'),
    ('boxscore.teams.SIDE.teamStats', 'object', 'teamSkaterStats'),
    ('boxscore.teams.SIDE.teamStats.teamSkaterStats', 'measure',
        'goals shots hits pim powerPlayGoals powerPlayOpportunities faceOffWinPercentage blocked giveaways takeaways'),
    ('team_stats', 'list', 'teams'),
    ('team_stats.teams[]', 'list', 'teamStats'),
    ('team_stats.teams[].teamStats[]', 'list', 'splits'),
    ('team_stats.teams[].teamStats[].splits[]', 'object', 'stat'),
    ('team_stats.teams[].teamStats[].splits[].stat', 'measure',
        'gamesPlayed wins losses ot pts goalsPerGame goalsAgainstPerGame '
        || 'powerPlayPercentage penaltyKillPercentage shotsPerGame shotsAllowed'),
    ('roster', 'list', 'roster'),
    ('roster.roster[]', 'object', 'person position'),
    ('roster.roster[].person', 'id', 'id'),
    ('roster.roster[].person', 'text', 'fullName'),
    ('roster.roster[].position', 'text', 'name type code'),
    ('player_stats', 'list', 'stats'),
    ('player_stats.stats[]', 'list', 'splits'),
    ('player_stats.stats[].splits[]', 'text', 'season'),
    ('player_stats.stats[].splits[]', 'object', 'stat'),
    ('player_stats.stats[].splits[].stat', 'measure',
        'games goals assists points plusMinus wins losses savePercentage goalAgainstAverage')
), fields AS (
    SELECT DISTINCT replace(parent, 'SIDE', side) AS parent, name, kind
    FROM listed, unnest(string_split(names, ' ')) AS split(name), unnest(['home', 'away']) AS sides(side)
)
SELECT parent, list(name ORDER BY name) AS names, list(kind ORDER BY name) AS kinds FROM fields GROUP BY parent
