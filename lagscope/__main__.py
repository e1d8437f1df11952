from lagscope.cli import main

main()
